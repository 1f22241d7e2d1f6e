"""Default parameters of the log reports.

The values below define what a well-formed log line is and what the reports
search for. They are part of the report format: changing them changes the
numbers, so callers pass other values explicitly instead of editing these.
"""

# Whole-line layout `HH:mm:ss.SSS [thread] LEVEL logger - message`; the five
# capture groups are, in order: time text, thread (with brackets), level,
# logger and message.
LINE_PATTERN = r"(\d{2}:\d{2}:\d{2}\.\d{3})\s(\[.+\])\s(ERROR|WARN|DEBUG|INFO)\s+(.*)\s-\s(.+)"

# Search pattern for injected tokens: 5 to 15 three-character tokens, each
# either lower-lower-digit (`ae0`) or upper-digit-lower (`K7m`).
SEARCH_PATTERN = r"([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"

# A pattern that every non-empty message matches; it disables the search.
ANY_MESSAGE_PATTERN = r"(.+)"

# Format of the time capture in the default layout.
TIME_FORMAT = "HH:mm:ss.SSS"

# Width of a time-of-day interval, in seconds.
INTERVAL_SECONDS = 300

# Level whose intervals the busiest-interval report ranks.
REPORT_LEVEL = "ERROR"

# The four levels a default line can carry, in binary (report) order.
LEVELS = ("DEBUG", "ERROR", "INFO", "WARN")

# Layout written by hosts that put the date before the time.
DATED_LINE_PATTERN = (
    r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3})\s(\[.+\])\s(ERROR|WARN|DEBUG|INFO)\s+(.*)\s-\s(.+)"
)
DATED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

SECONDS_PER_DAY = 86400
