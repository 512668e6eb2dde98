"""Regular expressions with the same meaning in Java and in other SQL engines.

``\\s`` and ``\\b`` are avoided on purpose: their meaning differs between
engines (vertical tab, accented letters).
"""

# A link: case-sensitive http:// or https:// followed by characters other than
# space, tab, LF, VT, FF, CR, angle brackets and quotes. Trailing punctuation
# stays part of the link.
URL = r"https?://[^ \t\n\x0B\f\r<>'\"]+"

# A dotted quad of 1-3 digit groups that touches no letter, digit or underscore
# of any script. Octets are not range-checked.
QUAD = r"(^|[^\p{L}\p{Nd}_])[0-9]{1,3}(\.[0-9]{1,3}){3}($|[^\p{L}\p{Nd}_])"

# What every dotted quad holds. It is found much faster, so texts without it need not be searched for the whole.
QUAD_CORE = r"[0-9]\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]"

# A link whose host is a dotted quad.
QUAD_URL = r"https?://([0-9]{1,3}\.){3}[0-9]{1,3}"

# Keywords that mark a link as suspicious when found anywhere in the
# lower-cased original URL.
SUSPICIOUS_KEYWORDS = ["login", "verify", "account", "secure", "password",
                       "update", "confirm", "bank", "paypal", "amazon"]
KEYWORDS = "|".join(SUSPICIOUS_KEYWORDS)

# URL parts: scheme, authority (up to the first /, ? or #), path (up to the
# first ? or #) and a trailing ;params segment that holds no slash.
SCHEME = r"^([^:]+)://"
AUTHORITY = r"^[^:]+://([^/?#]*)"
PATH = r"^[^:]+://[^/?#]*([^?#]*)"
PARAMS = r";[^/]*$"

# White space at either end of a text (ASCII white space and Unicode spaces).
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

# Word terms of the vocabulary recipe: runs of two or more letters, decimal
# digits or underscores of any script.
WORD_TERM = r"[\p{L}\p{Nd}_]{2,}"
