"""Jobs of (spark, tables_dir) over a folder of landed tables, with reference SQL beside them."""
