"""Text rules of the access-log format, stated once.

All patterns are Java regular expressions, given as Python raw strings so that
no SQL string escaping applies.
"""

# A record is a maximal run of characters other than space, tab, LF, CR and
# form feed.  Vertical tab and no-break space do not separate records.
RECORD_PATTERN = r"[^ \t\n\r\f]+"

# The third non-empty field of a record, given that it is 14 digits: a start time.
START_TIME_PATTERN = r"^[|\\]*+[^|\\]++[|\\]++[^|\\]++[|\\]++([0-9]{14})(?![^|\\])"

# The host of a record's URL: what follows the first '://' up to a port, path,
# query, fragment or the next field.
HOST_PATTERN = r"://([^/:?#|\\]*)"

# The characters a record splits on when it is cut into fields: pipe and
# backslash.  Runs of them collapse, so empty fields never appear.
FIELD_PATTERN = r"[^|\\]+"

# The second non-empty field of a record, anchored at its start, with
# possessive quantifiers so that long records never backtrack.  Group 1 is the
# field; the match fails (giving '') when the record has fewer than two fields.
SECOND_FIELD_PATTERN = r"^[|\\]*+[^|\\]++[|\\]++([^|\\]++)"

# A record whose second field is a valid client id, captured as group 1: the
# 32 characters must be followed by a separator or the end of the record.
VALID_SECOND_FIELD_PATTERN = r"^[|\\]*+[^|\\]++[|\\]++([a-zA-Z0-9]{32})(?![^|\\])"

# A valid client id: exactly 32 ASCII letters or digits, case kept.  \A and \z
# are used instead of ^ and $ because $ also matches before a trailing line
# terminator such as U+2028.
CLIENT_ID_PATTERN = r"\A[a-zA-Z0-9]{32}\z"

# Characters that split 'include' keyword entries.  'frequency' and 'exclude'
# entries split at LF only.
INCLUDE_SPLIT_PATTERN = r"[ \t\n\r\f]"
LINE_SPLIT_PATTERN = r"\n"

# The date segment of a landing path 'collector/YYYY-MM-DD/segment'.
LOG_DAY_PATTERN = r"^[^/]*/(\d{4}-\d{2}-\d{2})/"

# A file is hidden when the last segment of its path starts with '_' or '.'.
HIDDEN_FILE_PATTERN = r"(^|/)[_.][^/]*$"

# One line of the frequency text output: client id, SPACE TAB SPACE, keyword,
# TAB, a count of 1 to 18 digits.  Keywords hold no whitespace.
EARLIER_COUNT_PATTERN = r"\A([a-zA-Z0-9]{32}) \t ([^ \t\n\r\f\x0B]+)\t([0-9]{1,18})\z"

# The keyword lists the two original jobs compiled in.
FREQUENCY_KEYWORDS = ("qunar", "elong", "tuniu", "ly", "ctrip")
INCLUDE_KEYWORDS = ("qunar", "elong", "tuniu", "ly")
EXCLUDE_KEYWORDS = ("ctrip",)
