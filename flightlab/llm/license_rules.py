"""Reference data for license detection: normalization rules, sentence patterns and match rules."""

from typing import NamedTuple

# Only sentences containing one of these keywords (case-insensitive) are scanned.
KEYWORDS = (
    "licen right permi warrant distribut domain gpl under advertis endorse".split()
)

# Regex replacements, applied in order, that normalize the wording of a lowercase sentence.
NORMALIZATION_RULES = (
    (r"(?<=\d)\+", " or later"),
    ("©", " copyright "),
    ("licen[cs]e:", " licensed under "),
    (r"[^\p{L}\p{N}]+", " "),
    ("licenc", "licens"),
    (r"(?<=gpl)v(?=\d)", " "),
    (r"\b(version|ver|v) ?(?=\d)", ""),
    ("(gnu )?affero general public license", "agpl"),
    ("(gnu )?(lesser|library) general public license", "lgpl"),
    ("(gnu )?general public license", "gpl"),
    ("gnu (?=[al]?gpl)", ""),
    (" as published by the free software foundation( either)?", ""),
    ("( of the license)? or (at your option )?any later version", " or later"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("european union public license", "eupl"),
    ("common development and distribution license", "cddl"),
    ("(gnu )?free documentation license", "gfdl"),
    ("apache (software )?license", "apache"),
    ("creative commons attribution", "cc by"),
    ("creative commons zero", "cc0"),
    ("non ?commercial", "nc"),
    ("share ?alike", "sa"),
    ("no ?deriv(ative)?s", "nd"),
    (
        "(released|distributed|published|available|provided|modify it) under",
        "licensed under",
    ),
    ("subject to|governed by|spdx license identifier", "licensed under"),
    ("licensed under (either|both)( of)?", "licensed under"),
    (
        "licensed under (the )?(terms (and conditions )?of )?(the |an? )?",
        "licensed under ",
    ),
    (r"\b(not|never|no longer)( be)? licensed under", "license denied"),
)

# License categories, ordered from most to least restrictive.
CATEGORIES = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)

# The category of each Creative Commons license variant, and the pattern for each version.
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-NC": "non_commercial",
    "BY-NC-ND": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
}
_CC_VERSION_PATTERNS = {
    "1.0": "1",
    "2.0": "2(?! 5)",
    "2.5": "2 5",
    "3.0": "3",
    "4.0": "4",
}

# Licenses that a single sentence can grant, as (SPDX identifier, normalized name regex, category).
# Order matters: a name must come before any other name that is a prefix of it.
NAMED_LICENSES = (
    ("0BSD", "0bsd|zero clause bsd", "permissive"),
    ("AGPL-3.0-or-later", "agpl 3( 0)? or later", "copyleft"),
    ("AGPL-3.0-only", "agpl 3", "copyleft"),
    ("Apache-2.0", "apache 2", "permissive"),
    ("Artistic-2.0", "artistic (license )?2", "weak_copyleft"),
    ("BSD-2-Clause", "bsd 2 clause|(2 clause|simplified) bsd", "permissive"),
    ("BSD-3-Clause", "bsd 3 clause|(3 clause|new|modified) bsd", "permissive"),
    ("BSL-1.0", "bsl 1 0|boost software license", "permissive"),
    *(
        (
            f"CC-{terms}-{version}",
            f"cc {terms.lower().replace('-', ' ')} {pattern}",
            category,
        )
        for terms, category in _CC_CATEGORIES.items()
        for version, pattern in _CC_VERSION_PATTERNS.items()
    ),
    ("CC0-1.0", "cc0", "public_domain"),
    ("CDDL-1.0", "cddl 1 0", "weak_copyleft"),
    ("CDDL-1.1", "cddl 1 1", "weak_copyleft"),
    ("EPL-1.0", "epl 1", "weak_copyleft"),
    ("EPL-2.0", "epl 2", "weak_copyleft"),
    ("EUPL-1.2", "eupl 1 2", "copyleft"),
    ("GFDL-1.3-or-later", "gfdl 1 3 or later", "copyleft"),
    ("GFDL-1.3-only", "gfdl 1 3", "copyleft"),
    ("GPL-2.0-or-later", "gpl 2( 0)? or later", "copyleft"),
    ("GPL-2.0-only", "gpl 2", "copyleft"),
    ("GPL-3.0-or-later", "gpl 3( 0)? or later", "copyleft"),
    ("GPL-3.0-only", "gpl 3", "copyleft"),
    ("ISC", "isc", "permissive"),
    ("LGPL-2.1-or-later", "lgpl 2 1 or later", "weak_copyleft"),
    ("LGPL-2.1-only", "lgpl 2 1", "weak_copyleft"),
    ("LGPL-3.0-or-later", "lgpl 3( 0)? or later", "weak_copyleft"),
    ("LGPL-3.0-only", "lgpl 3", "weak_copyleft"),
    ("MIT-0", "mit 0|mit no attribution", "permissive"),
    ("MIT", "mit", "permissive"),
    ("MPL-1.1", "mpl 1 1", "weak_copyleft"),
    ("MPL-2.0", "mpl 2", "weak_copyleft"),
    ("Unlicense", "unlicense", "public_domain"),
    ("Zlib", "zlib", "permissive"),
)

# The final normalization step expands "licensed under A or B" into one grant per license.
_LICENSE_NAME_PATTERN = "|".join(name for _, name, _ in NAMED_LICENSES)
MULTI_LICENSE_REWRITE = (
    rf" (or|and) (under )?(the )?(?=({_LICENSE_NAME_PATTERN})(?!\S))(?<=licensed under .{{1,200}})",
    " licensed under ",
)

# Maps each sentence id to the regex that matches it in normalized text.
SENTENCE_PATTERNS = {
    **{f"grant:{spdx}": f"licensed under ({name})" for spdx, name, _ in NAMED_LICENSES},
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-permission": "permission to use copy modify and (or )?distribute this software for any "
    "purpose with or without fee",
    "bsd-permission": "redistribution and use in source and binary forms with or without "
    "modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "see-license": "(a copy of|see) the (license|mpl|[al]?gpl)",
    "as-is": "is provided (by .{1,80} )?as is|on an as is basis|without any warranty",
    "public-domain": "(dedicated|released|placed) (to|into|in) the public domain",
    "rights-reserved": "all rights reserved",
    "copyright": r"copyright (c |copyright )?\d{4}",
}

# Id for a sentence that mentions a license but matches none of the patterns above.
UNKNOWN = "unknown"

# License assigned to a text that reserves all rights and grants no license.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseRule(NamedTuple):
    """A sequence of consecutive sentence ids that identifies a license."""

    license: str
    category: str
    sentences: tuple[str, ...]


_BSD_BASE_CLAUSES = ("bsd-permission", "bsd-source", "bsd-binary")

# Each rule consumes the sentences it matches, so it must come before any rule that it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_BASE_CLAUSES, "bsd-advertising", "bsd-endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_BASE_CLAUSES, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_BASE_CLAUSES),
    LicenseRule("MIT", "permissive", ("mit-permission", "mit-notice")),
    LicenseRule("MIT-0", "permissive", ("mit-permission", "as-is")),
    LicenseRule("ISC", "permissive", ("isc-permission", "as-is")),
    LicenseRule("Unlicense", "public_domain", ("unlicense-release",)),
    *(
        LicenseRule(spdx, category, (f"grant:{spdx}",))
        for spdx, _, category in NAMED_LICENSES
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", ("public-domain",)),
)
