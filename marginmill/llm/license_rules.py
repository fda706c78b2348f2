"""Sentence patterns for common licences and notices, and the rules that map sentence sequences to licences."""

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "unknown",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)

# Every known sentence contains one of these keywords or a short name, regardless of spelling or line wrapping.
LEGAL_KEYWORDS = (
    *(
        "licen",
        "right",
        "©",
        "permission",
        "redistribut",
        "warrant",
        "liable",
        "advertising",
    ),
    *(
        "under",
        "domain",
        "commons",
        "subject",
        "governed",
        "(c)",
        "endorse",
        "public",
        "gpl",
        "apache",
        "bsd",
    ),
)
# Matched as whole words, since many ordinary words contain them.
SHORT_NAME_PATTERN = r"(?<![a-z])(?:cc|mit|mpl|epl)(?![a-z])"

# Applied in order to a lowercased sentence, leaving only words, version numbers and single spaces.
NORMALIZATION_RULES = (
    ("licenc", "licens"),
    (r"©|\(c\)", " copyright "),
    (r"[^a-z0-9.+]+|(?<!\d)[.+]|\.(?!\d)", " "),
    (r"(?:\b|(?<=gpl))(?:version|ver|v) *(?=\d)", " "),
    (r"\bnon *commercial\b", "nc"),
    (r"\bshare *alike\b", "sa"),
    (r"\bno *deriv(?:ative +works|atives|s)\b", "nd"),
    (r"\bcreative *commons(?: +org +licenses)?\b", "cc"),
    (r"\bcc +attribution\b", "cc by"),
    (" +", " "),
)

VERSION_PATTERN = r" (\d(?:\.\d)?)\b"
_OR_LATER = r"(?:\+|(?: of the license)? or(?: at your option)?(?: any)? later)?"
_VERSIONED = rf"(?: license)?(?: as published by the free software foundation)?(?:(?: either)?{VERSION_PATTERN}{_OR_LATER})?"
_TERMS = "(?:the terms (?:and conditions )?of )?(?:either )?(?:the |an? )?"
_GRANT = (
    "(?:(?<!not )(?:licensed|released|distributed|available|published|provided|offered|modify it) under"
    f"|subject to|governed by|license identifier|license|or) {_TERMS}"
)
_SOFTWARE = "(?:the|this) software"

# Maps each sentence id to a regex over normalised text. If two match at the same position, the first takes precedence.
SENTENCE_PATTERNS = {
    # Notices that name a licence.
    "Agpl": f"{_GRANT}(?:gnu )?(?:affero general public|agpl){_VERSIONED}",
    "Lgpl": f"{_GRANT}(?:gnu )?(?:(?:lesser|library) general public|lgpl){_VERSIONED}",
    "Gpl": f"{_GRANT}(?:gnu general public|(?:gnu )?gpl|general public license){_VERSIONED}",
    "Mpl": f"{_GRANT}(?:mozilla public|mpl){_VERSIONED}",
    "Epl": f"{_GRANT}(?:eclipse public|epl(?= \\d)){_VERSIONED}",
    "Apache": f"{_GRANT}apache(?: software)?(?= license| \\d){_VERSIONED}",
    "Mit": f"(?!or (?:either )?(?:the |an? )?mit(?!(?: style)? license)){_GRANT}mit(?:(?: style)? license)?",
    "Isc": f"(?!or ){_GRANT}isc(?: license)?",
    "Bsd3": f"{_GRANT}(?:bsd 3 clause|(?:3 clause|new|modified) bsd)(?: license)?",
    "Bsd2": f"{_GRANT}(?:bsd 2 clause|(?:2 clause|simplified) bsd)(?: license)?",
    "Bsd": f"{_GRANT}bsd(?: style)? license",
    "CcByNcNd": f"(?:{_GRANT})?cc by nc nd{_VERSIONED}",
    "CcByNcSa": f"(?:{_GRANT})?cc by nc sa{_VERSIONED}",
    "CcByNc": f"(?:{_GRANT})?cc by nc{_VERSIONED}",
    "CcByNd": f"(?:{_GRANT})?cc by nd{_VERSIONED}",
    "CcBySa": f"(?:{_GRANT})?cc by sa{_VERSIONED}",
    "CcBy": f"(?:{_GRANT}cc by|cc by(?= license| \\d\\.\\d)){_VERSIONED}",
    "CcZero": f"{_GRANT}(?:cc )?cc(?:0| zero)",
    "Unlicense": f"{_GRANT}unlicense|free and unencumbered software released into the public domain",
    "PublicDomain": "(?:dedicated to|placed in|released into|this (?:work|file|text) is in) the public domain",
    # Sentences of the MIT and ISC licences.
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitCondition": "the above copyright notice and this permission notice shall be included in all copies",
    "MitAsIs": f"{_SOFTWARE} is provided as is without warranty of any kind",
    "IscGrant": f"permission to use copy modify and(?: or)? distribute {_SOFTWARE} for any purpose with or without fee",
    "IscAsIs": f"{_SOFTWARE} is provided as is and the authors? disclaims? all warranties",
    # Sentences of the BSD licences.
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": f"all advertising materials mentioning features or use of {_SOFTWARE} must display",
    "BsdEndorsement": f"be used to endorse or promote products derived from {_SOFTWARE} without specific prior",
    "BsdAsIs": "as is and any express or implied warranties",
    # Generic sentences that may appear with any licence, or without one.
    "NoLiability": "in no event shall .{1,100}? be liable for any",
    "Copyright": r"(?:copyright ){1,2}\d{4}",
    "AllRightsReserved": "all rights reserved",
    "OtherGrant": "(?<!not )licensed under|license identifier",
}


class Rule(NamedTuple):
    """``sequence`` is a regex over space-separated sentence ids. ``$1`` in ``license`` is its first capture group."""

    license: str
    category: str
    sequence: str


_ANY_VERSION = r"((?:-\S+)?)"

# Applied in order; each rule only matches sentence ids that earlier rules have not consumed.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "(?:BsdGrant BsdSource BsdBinary BsdEndorsement|Bsd3)",
    ),
    Rule("BSD-2-Clause", "permissive", "(?:BsdGrant BsdSource BsdBinary|Bsd2)"),
    Rule("BSD", "permissive", "Bsd"),
    Rule("MIT", "permissive", "(?:MitGrant MitCondition|Mit)"),
    Rule("MIT-0", "permissive", "MitGrant MitAsIs"),
    Rule("ISC", "permissive", "(?:IscGrant IscAsIs|Isc)"),
    Rule("Apache$1", "permissive", f"Apache{_ANY_VERSION}"),
    Rule("AGPL$1", "copyleft", f"Agpl{_ANY_VERSION}"),
    Rule("GPL$1", "copyleft", f"Gpl{_ANY_VERSION}"),
    Rule("LGPL$1", "weak_copyleft", f"Lgpl{_ANY_VERSION}"),
    Rule("MPL$1", "weak_copyleft", f"Mpl{_ANY_VERSION}"),
    Rule("EPL$1", "weak_copyleft", f"Epl{_ANY_VERSION}"),
    Rule("CC-BY-NC-ND$1", "non_commercial", f"CcByNcNd{_ANY_VERSION}"),
    Rule("CC-BY-NC-SA$1", "non_commercial", f"CcByNcSa{_ANY_VERSION}"),
    Rule("CC-BY-NC$1", "non_commercial", f"CcByNc{_ANY_VERSION}"),
    Rule("CC-BY-ND$1", "no_derivatives", f"CcByNd{_ANY_VERSION}"),
    Rule("CC-BY-SA$1", "copyleft", f"CcBySa{_ANY_VERSION}"),
    Rule("CC-BY$1", "permissive", f"CcBy{_ANY_VERSION}"),
    Rule("CC0-1.0", "public_domain", "CcZero"),
    Rule("Unlicense", "public_domain", "Unlicense"),
    Rule("public-domain", "public_domain", "PublicDomain"),
    Rule("unknown", "unknown", "(?:OtherGrant|MitGrant|IscGrant|BsdGrant)"),
    # Between a copyright line and a licence, the phrase is boilerplate and does not restrict the licence.
    Rule(
        "all-rights-reserved",
        "proprietary",
        "(?:(?<!Copyright )AllRightsReserved|AllRightsReserved(?! <))",
    ),
)
