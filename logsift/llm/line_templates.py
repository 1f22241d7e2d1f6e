"""Dropping lines that recur across documents, found as log-style templates.

Lines, and the sentences in them, are parsed with a tree of fixed depth: by their number of words, then by
their first words. Words that hold a digit are variable fields and count as equal.
Within a leaf, lines that agree in most places form a template, in which the places
where they differ are variable too. A template found in several different texts is
boilerplate or a passage copied around, and its lines are dropped. Near copies of a
text form a group that counts as one text, so what only they share stays in all of them.

A passage may start or end inside a sentence. Runs of more than `SHORT_WORDS` equal words
are therefore dropped too, wherever they stand. Every such run holds the smallest hash of
its shorter runs, so texts that share one are found by a few hashes each.

Each text is read once, into a table of its lines' hashes, its words' codes and a sketch of
its word pairs. Only texts with a shared passage, and those that lose words, are read again.

A leaf with very many different lines is parsed in blocks, and then the blocks'
templates are parsed like lines, so no task holds more than a block.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from logsift.llm.components import connected_components
from logsift.llm.tables import map_arrow, stored, stored_alone, with_maybe
from logsift.llm.words import IS_WORD_BYTE, TextBlock, mix, text_blocks, window_hashes
from logsift.session import bounded_broadcast

LEADING_WORDS = 3
MIN_WORDS = 3
MIN_TEXTS = 3
# Longer lines do not come about twice by chance, so two texts are enough for them.
SHORT_WORDS = 50
SIMILARITY = 0.8
BLOCK_LINES = 200
SKETCH = 128
# Two texts are near copies if they have this share of all their word pairs in common.
# Word pairs outlast scattered edits, while texts that only share boilerplate differ in
# whole stretches.
COPY_SHARE = 0.55
# Near copies are found by equal runs of `BAND` groups of the sketch: at the smallest share,
# 99 of 100 pairs have one of `BANDS` in common.
BAND, BANDS = 3, 24

# Stand for every word that holds a digit, and for the places in which a template's lines differ.
_FIELD, _VARIABLE = np.uint32(0), np.uint32(0xFFFFFFFF)
_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?")] = True


def _spans(first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Runs of words as single integers: the position of the first word, and how many there are."""
    return (first.astype(np.int64) << 32) + size


def parse_lines(block: TextBlock, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Lines and their sentences of at least `MIN_WORDS` words, in order of texts, and the codes of all words.

    A line has its text's `row`, and as `spans`, `leaves` and `lines` its place, its leaf and its hash.
    """
    words = hashes.copy()
    digits = block.totals(_DIGITS[block.data])
    words[digits[block.end] > digits[block.start]] = _FIELD
    number = block.totals(block.data == 10)[block.start]
    opens = np.ones(len(words), bool)
    opens[1:] = (number[1:] != number[:-1]) | (block.row[1:] != block.row[:-1])
    cuts = opens.copy()
    cuts[1:] |= _SENTENCE_END[block.data[block.end[:-1] - 1]]
    line, sentence = np.flatnonzero(opens), np.flatnonzero(cuts)
    line_size, sentence_size = (np.diff(np.append(first, len(words))) for first in (line, sentence))
    # A line of one sentence counts once.
    part = ~(opens[sentence] & np.append(opens, True)[sentence + sentence_size])
    first = np.concatenate((line, sentence[part]))
    size = np.concatenate((line_size, sentence_size[part]))
    first, size = first[size >= MIN_WORDS], size[size >= MIN_WORDS]
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    taken = words[np.repeat(first, size) + place]
    salted = mix(taken + mix(place.astype(np.uint64)))
    starts = np.cumsum(size) - size
    sums = np.add.reduceat(salted, starts) if len(starts) else salted
    leading = np.where(place < LEADING_WORDS, salted, np.uint64(0))
    leaf = np.add.reduceat(leading, starts) if len(starts) else leading
    row = block.row[first]
    order = np.argsort(row, kind="stable")
    return {
        "row": row[order],
        "spans": _spans(first - block.first[row], size)[order],
        "leaves": mix(leaf + mix(size.astype(np.uint64))).view(np.int64)[order],
        "lines": mix(sums + size.astype(np.uint64)).view(np.int64)[order],
        "codes": np.minimum(words >> np.uint64(32), np.uint64(_VARIABLE - 1)).astype("<u4"),
    }


def long_runs(block: TextBlock, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of `SHORT_WORDS` + 1 words in one text: first word, hash, and smallest hash of a half as long run."""
    half = SHORT_WORDS // 2
    n = len(words) - SHORT_WORDS
    if n <= 0:
        return np.zeros(0, np.int64), words[:0], words[:0]
    halves = window_hashes(words, half)
    whole = mix(halves[:n] + mix(halves[half : half + n] + mix(halves[half + 1 : half + 1 + n])))
    least = halves[:n].copy()
    for i in range(1, SHORT_WORDS + 2 - half):
        np.minimum(least, halves[i : i + n], out=least)
    first = np.flatnonzero(block.row[:n] == block.row[SHORT_WORDS:])
    return first, whole[first], least[first]


def find_templates(lines: list[np.ndarray]) -> tuple[list[int], list[np.ndarray]]:
    """Assign lines of one leaf to templates, in order, and return the templates.

    A line joins the template it agrees with in most places, if these are enough. Else
    it starts a template. A variable place agrees with nothing, so all lines of a
    template agree with each other in enough places, however many they are.
    """
    chosen, n = [], 0
    templates = np.zeros((len(lines), len(lines[0])), np.uint32)
    for line in lines:
        best = n
        if n:
            equal = (templates[:n] == line) & (line != _VARIABLE)
            share = equal.mean(1)
            closest = int(share.argmax())
            if share[closest] >= SIMILARITY:
                best = closest
                templates[best][~equal[best]] = _VARIABLE
        if best == n:
            templates[n] = line
            n += 1
        chosen.append(best)
    return chosen, list(templates[:n])


def _parse_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (leaf, part, line, words), parts in order: each line's template and that template's words."""
    part, lines, words = None, [], []
    solved: list[tuple] = []

    def solve() -> None:
        chosen, templates = find_templates(words)
        # A template is named by its first line, so names are unique over all parts.
        names = {}
        for line, template in zip(lines, chosen, strict=True):
            names.setdefault(template, line)
        codes = [template.tobytes() for template in templates]
        solved.extend((part[0], line, names[t], codes[t]) for line, t in zip(lines, chosen, strict=True))

    def found() -> pa.RecordBatch:
        # Most leaves have a few lines only, so many of them go into one batch.
        columns = zip(*solved, strict=True) if solved else [()] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
        solved.clear()
        return pa.RecordBatch.from_arrays(arrays, ["leaf", "line", "template", "words"])

    for batch in batches:
        for leaf, number, line, code in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (leaf, number) != part:
                if lines:
                    solve()
                part, lines, words = (leaf, number), [], []
            lines.append(line)
            words.append(np.frombuffer(code, "<u4"))
        yield found()
    if lines:
        solve()
        yield found()


def _templates(lines: DataFrame) -> DataFrame:
    """(line, template) of distinct lines (leaf, line, words)."""
    parts = F.ceil(F.count("*") / BLOCK_LINES)
    large = bounded_broadcast(stored(lines.groupBy("leaf").agg(parts.alias("parts")).where("parts > 1"), "leaves"))[0]

    def parse(rows: DataFrame, part) -> DataFrame:
        rows = rows.select("leaf", part.cast("long").alias("part"), "line", "words")
        rows = rows.repartition("leaf", "part").sortWithinPartitions("leaf", "part", "line")
        return stored(map_arrow(rows, _parse_leaves, "leaf long, line long, template long, words binary"), "templates")

    placed = lines.join(large, "leaf", "left")
    first = parse(placed, F.coalesce(F.pmod(F.xxhash64("line"), "parts"), F.lit(0)))
    # The templates of a leaf's parts, each under its name, are parsed together.
    again = first.where("line = template").join(large, "leaf", "left_semi")
    second = parse(again, F.lit(0)).select(F.col("line").alias("template"), F.col("template").alias("merged"))
    joined = first.select("line", "template").join(second, "template", "left")
    return joined.select("line", F.coalesce("merged", "template").alias("template"))


def sketch_texts(block: TextBlock, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, one byte for each of `SKETCH` groups of its word pairs, 0 for an empty group, and its bands.

    The bytes come from the smallest hash of a group, so the share of equal bytes
    estimates the share of word pairs that two texts have in common. For the bands,
    empty groups take the hash of the next filled one.
    """
    pairs = window_hashes(words, 2)
    inside = block.row[1:] == block.row[:-1]
    row, pairs = block.row[1:][inside], pairs[: len(inside)][inside]
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    least = np.full(block.n_rows * SKETCH, none)
    np.minimum.at(least, row * SKETCH + (pairs % np.uint64(SKETCH)).astype(np.int64), pairs >> np.uint64(8))
    codes = np.where(least == none, np.uint64(0), mix(least) % np.uint64(255) + np.uint64(1))
    least = least.reshape(-1, SKETCH)
    step = 1
    while step < SKETCH:
        least = np.where(least == none, np.roll(least, -step, 1), least)
        step *= 2
    groups = least[:, : BAND * BANDS].reshape(-1, BANDS, BAND)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), groups.shape[:2])
    for i in range(BAND):
        bands = mix(bands + groups[:, :, i])
    return codes.astype(np.uint8).reshape(-1, SKETCH), bands.view(np.int64)


TEXTS = (
    "text_id long, sketch binary, bands array<long>, codes binary, "
    "spans array<long>, leaves array<long>, lines array<long>, marks array<long>"
)


def _bounds(row: np.ndarray, n_rows: int) -> pa.Array:
    return pa.array(np.searchsorted(row, np.arange(n_rows + 1)), pa.int32())


def _read_texts(docs: DataFrame) -> DataFrame:
    """What the texts' lines, passages and likeness to others are found by; a text may have several equal rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            # Copies of a text in the same task are read once.
            first = {text_id: i for i, text_id in reversed(list(enumerate(batch.column(0).to_pylist())))}
            batch = batch.take(pa.array(sorted(i for text_id, i in first.items() if text_id not in seen), pa.int64()))
            seen |= first.keys()
            for at, block in text_blocks(batch.column(1)):
                words, n = block.hasher()(block.start, block.end), block.n_rows
                found = parse_lines(block, words)
                start, _, mark = long_runs(block, words)
                row = block.row[start]
                new = np.ones(len(row), bool)
                new[1:] = (mark[1:] != mark[:-1]) | (row[1:] != row[:-1])
                sketches, bands = sketch_texts(block, words)
                filled = sketches.any(1)
                ends = pa.array(block.first * 4, pa.int32()).buffers()[1]
                of_lines = _bounds(found["row"], n)
                columns = [
                    batch.column(0).slice(at, n),
                    pa.array([sketch.tobytes() for sketch in sketches], pa.binary()),
                    pa.ListArray.from_arrays(_bounds(np.repeat(np.flatnonzero(filled), BANDS), n), bands[filled].ravel()),
                    pa.Array.from_buffers(pa.binary(), n, [None, ends, pa.py_buffer(found["codes"].tobytes())]),
                    *(pa.ListArray.from_arrays(of_lines, found[name]) for name in ("spans", "leaves", "lines")),
                    pa.ListArray.from_arrays(_bounds(row[new], n), mark[new].view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in TEXTS.split(", ")])

    return map_arrow(_with_ids(docs), run, TEXTS)


def _with_ids(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("text").alias("text_id"), docs["text"]).where("text is not null")


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (a, b, sketch, other): the pairs (a, b) that are near copies."""
    for batch in batches:
        one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, SKETCH) for i in (2, 3))
        equal = ((one == other) & (one > 0)).sum(1)
        yield batch.select([0, 1]).filter(pa.array(equal >= COPY_SHARE * ((one | other) > 0).sum(1)))


def copy_groups(texts: DataFrame) -> DataFrame:
    """(text_id, copies) of the texts that have near copies; `copies` is the smallest text_id of their group.

    Texts with a band in common are compared with the smallest of them, and groups are
    joined along near copies, so they do not depend on how the texts are dealt over tasks.
    """
    bands = texts.select("text_id", F.explode("bands").alias("band"))
    least = bands.groupBy("band").agg(F.min("text_id").alias("b"), F.max("text_id").alias("last"))
    least = stored(least.where("b <> last").select("band", "b"), "bands")
    near = with_maybe(bands, least, "band").where("maybe").join(least, "band")
    near = stored(near.where("text_id <> b").select(F.col("text_id").alias("a"), "b").distinct(), "near-texts")
    ids = near.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()
    sketches = with_maybe(texts.select("text_id", "sketch"), ids, "text_id").where("maybe")
    sketches = stored(sketches.select("text_id", "sketch").distinct(), "sketches")
    pairs = near.join(sketches.withColumnRenamed("text_id", "a"), "a")
    pairs = pairs.join(sketches.select(F.col("text_id").alias("b"), F.col("sketch").alias("other")), "b")
    links = map_arrow(pairs.select("a", "b", "sketch", "other"), _alike, "a long, b long")
    return connected_components(links).select(F.col("node").alias("text_id"), F.col("component").alias("copies"))


def _shared(keys: DataFrame, name: str) -> DataFrame:
    """The values of column `name` that texts of more than one group hold."""
    ends = keys.groupBy(name).agg(F.min("copies").alias("least"), F.max("copies").alias("last"))
    return ends.where("least <> last").select(name)


def _recurring_runs(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """(text_id, span) of the runs of more than `SHORT_WORDS` words that different texts share."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch.column(2).to_pylist()
            for at, block in text_blocks(batch.column(1)):
                first, whole, mark = long_runs(block, block.hasher()(block.start, block.end))
                row = block.row[first]
                ends = np.searchsorted(row, np.arange(block.n_rows + 1))
                keep = np.zeros(len(row), bool)
                for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
                    keep[a:b] = np.isin(mark[a:b].view(np.int64), np.array(shared[at + i], np.int64))
                first, whole, row = first[keep], whole[keep], row[keep]
                ids, copies = (batch.column(i).slice(at, block.n_rows).take(pa.array(row)) for i in (0, 3))
                spans = _spans(first - block.first[row], SHORT_WORDS + 1)
                columns = [pa.array(whole.view(np.int64)), ids, copies, pa.array(spans)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "text_id", "copies", "span"])

    marks = texts.select("text_id", "copies", F.explode("marks").alias("mark"))
    common = stored(_shared(marks, "mark"), "marks")
    found = with_maybe(marks, common, "mark").where("maybe").join(common, "mark")
    found = stored(found.groupBy("text_id", "copies").agg(F.collect_set("mark").alias("marks")), "marked-texts")
    marked = with_maybe(_with_ids(docs), found, "text_id").where("maybe").groupBy("text_id").agg(F.first("text").alias("text"))
    marked = marked.join(found, "text_id").select("text_id", "text", "marks", "copies")
    held = stored(map_arrow(marked, runs, "key long, text_id long, copies long, span long"), "runs")
    return held.join(_shared(held, "key"), "key").select("text_id", "span")


def cut_spans(text: str, spans: list[int]) -> tuple[str, int]:
    """`text` without the words in `spans`, and how many lines lost words; lines left without words go whole."""
    data = text.encode()
    inside = IS_WORD_BYTE[np.frombuffer(data, np.uint8)]
    start = np.flatnonzero(np.diff(inside, prepend=False) & inside).tolist()
    gone = bytearray(len(start))
    for span in spans:
        first, size = span >> 32, span & 0xFFFFFFFF
        gone[first : first + size] = b"\1" * size
    out, n_cut, at, word = [], 0, 0, 0
    for line in data.split(b"\n"):
        end = at + len(line)
        to = bisect_left(start, end, word)
        n_gone = gone.count(1, word, to)
        if not n_gone:
            out.append(line)
        else:
            n_cut += 1
            if n_gone < to - word:
                kept, i = [data[at : start[word]]], word
                while -1 < (i := gone.find(0, i, to)):
                    after = gone.find(1, i, to)
                    kept.append(data[start[i] : end if after < 0 else start[after]])
                    i = to if after < 0 else after
                if gone[to - 1]:
                    kept[-1] = kept[-1].rstrip()
                out.append(b"".join(kept))
        at, word = end + 1, to
    return b"\n".join(out).decode(), n_cut


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc, text, spans): doc, the text without the spans, and how many lines lost words."""
    for batch in batches:
        texts, spans = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        cut = [cut_spans(text, of_text) if of_text else (text, 0) for text, of_text in zip(texts, spans, strict=True)]
        columns = [pa.array([text for text, _ in cut], pa.string()), pa.array([n for _, n in cut], pa.int32())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc", "text", "n_dropped"])


def _recurring_words(docs: DataFrame, min_texts: int) -> DataFrame:
    """(text_id, spans) of the texts that lose words: where these stand."""
    texts = stored(_read_texts(docs), "texts")
    groups = bounded_broadcast(stored_alone(lambda: copy_groups(texts), "copy-groups"))[0]
    grouped = texts.join(groups, "text_id", "left").withColumn("copies", F.coalesce("copies", "text_id"))
    lines = grouped.select("text_id", "copies", "codes", F.inline(F.arrays_zip("spans", "leaves", "lines")))
    lines = lines.withColumnsRenamed({"spans": "span", "leaves": "leaf", "lines": "line"})
    # Only leaves that different texts share can hold a recurring template. Lines of other
    # leaves that pass the filter change nothing, as texts are counted again.
    leaves = stored(_shared(lines, "leaf"), "leaves")
    n_words = F.col("span").bitwiseAND(0xFFFFFFFF)
    first = F.shiftright("span", 32)
    words = F.substring("codes", (first * 4 + 1).cast("int"), (n_words * 4).cast("int"))
    lines = with_maybe(lines, leaves, "leaf").where("maybe")
    shared = stored(lines.select("text_id", "copies", "span", "leaf", "line", words.alias("words")), "shared-lines")
    words = shared.groupBy("line").agg(F.first("leaf").alias("leaf"), F.first("words").alias("words"))
    named = stored_alone(lambda: _templates(stored(words, "line-words")), "line-templates")
    least = F.when(n_words > SHORT_WORDS, 2).otherwise(min_texts)
    held = shared.join(named, "line").groupBy("template", least.alias("least"))
    recurring = held.agg(F.count_distinct("copies").alias("texts")).where("texts >= least").select("template")
    recurring = stored(named.join(recurring, "template").select("line"), "recurring")

    dropped = shared.join(recurring, "line").select("text_id", "span")
    dropped = dropped.unionByName(_recurring_runs(docs, grouped))
    return dropped.groupBy("text_id").agg(F.collect_set("span").alias("spans"))


def drop_recurring_lines(docs: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """`docs` (with a text column) without lines whose template is in `min_texts` (2 or more) different texts.

    The same holds for sentences within lines. For more than `SHORT_WORDS` words, two
    texts are enough, and the words may start and end anywhere. `n_dropped` counts the
    lines that went whole or in part.

    Adds `n_lines` and `n_dropped`, in place of columns of these names; other columns
    are unchanged. Lines of fewer than three words always stay. Equal texts and near
    copies count once, so copies of a document do not make its lines recur. Null and
    empty texts stay as they are.
    """
    dropped = stored_alone(lambda: _recurring_words(docs, min_texts), "dropped")
    # Only texts that lose words are shuffled.
    rows = with_maybe(docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_id")), dropped, "text_id")
    changed = rows.where("maybe").join(dropped, "text_id", "left")
    changed = changed.select("doc", F.col("doc")["text"].alias("text"), "spans")
    schema = StructType([*changed.schema.fields[:2], StructField("n_dropped", IntegerType())])
    same = rows.where("not maybe").select("doc", F.col("doc")["text"].alias("text"), F.lit(0).alias("n_dropped"))
    rows = map_arrow(changed, _cut_texts, schema).unionByName(same)
    new = {
        "text": F.col("text"),
        "n_lines": F.coalesce(F.array_size(F.split(F.col("doc")["text"], "\n")), F.lit(0)),
        "n_dropped": F.col("n_dropped"),
    }
    old = {name: F.col("doc")[name] for name in docs.columns}
    return rows.select(*(column.alias(name) for name, column in (old | new).items()))
