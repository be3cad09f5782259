"""Regular expressions and character sets shared by the text functions.

All patterns use Java regex syntax and run inside the JVM.  Word
characters are spelled out as Unicode letters, digits and underscore,
because Java's ``\\w`` is ASCII-only and ``(?U)\\w`` also takes combining
marks.
"""

# Word characters of mentions and hashtags: Unicode letters (L), numbers (N), underscore.
WORD_CLASS = r"[\p{L}\p{N}_]"

# '@' then word characters, as long as possible; also matches inside e-mail addresses.
MENTION = "@" + WORD_CLASS + "+"

# '#' then word characters, as long as possible.
HASHTAG = "#" + WORD_CLASS + "+"

# 'http' or 'https', '://', then '!', U+0024..U+005F or 'a'..'z'.  The middle
# range takes commas, brackets, '@' and upper case; a link stops at white
# space, '#', '~', '"' or any non-ASCII character.
URL = r"https?://[!$-_a-z]+"

# Markup removed from post text, tried left to right at each position:
# a mention or hashtag, a link, 'RT ' at the very start, one punctuation
# character (U+0021..U+002F, U+003A..U+0040, '^', '|', newline), a digit run.
NOISE = r"[@#]" + WORD_CLASS + r"+|" + URL + r"|^RT |[!-/:-@^|\n]|[0-9]+"

# Everything above U+007F.
NON_ASCII = r"[^\x00-\x7F]"

# ASCII white space as str.split/strip see it: tab, U+000A..U+000D,
# U+001C..U+001F and space.  As literal characters and as a regex class body.
ASCII_WS_CHARS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "
ASCII_WS_CLASS = r"\t-\r\x1C-\x1F "

# Unicode white space (str.isspace): the ASCII set plus U+0085 and the
# Unicode separator categories Zs, Zl and Zp.
UNICODE_WS_CLASS = r"\t-\r\x1C-\x1F\x85\p{Z}"

# Capital ASCII letters.
ASCII_UPPER = "[A-Z]"

# Retweet marker at the start of a post, case-sensitive.
RETWEET_PREFIX = "RT "
