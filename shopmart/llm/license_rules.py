"""Sentence patterns for common license notices, and rules that map their sequences to licenses."""

from typing import NamedTuple

# Regex replacements applied in order to normalize a lowercased sentence.
NORMALIZATION_RULES = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?<=[0-9])\+", " or later "),
    ("[^a-z0-9]+", " "),
    (r"\b(?:version|v) ?(?=[0-9])|(?<=gpl)v?(?=[0-9])", " "),
    ("(?:gnu )?(?:affero general public license|agpl)", "agpl"),
    ("(?:gnu )?(?:(?:lesser|library) general public license|lgpl)", "lgpl"),
    ("(?:gnu )?(?:general public license|gpl)", "gpl"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("creative commons attribution", "cc by"),
    ("non ?commercial", "nc"),
    ("share ?alike", "sa"),
    ("no ?deriv(?:atives|s)", "nd"),
    (" +", " "),
)

# Prefilter: every known sentence contains one of these once lowercased, so other text is skipped.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "under",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "advertising",
    "public",
)

# Matches the grant phrase before a license name, including any licenses listed ahead of it.
_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!not be )(?<!never )(?<!no longer )"
    r"\b(?:licensed|released|distributed|published|provided|available|modify it)(?: to you)? under"
    r"|subject to|spdx license identifier|^license)"
    r"(?: the terms(?: and conditions)? of)?(?: either| both)?"
    r"(?:(?: \w+){1,6}? (?:or|and)){0,3}(?: the| an?)? "
)
# Disambiguates short license names that could also refer to a university or a library.
_LICENSE_SUFFIX_PATTERN = "(?: licenses?| or| and|$)"
_VERSION_PREFIX_PATTERN = (
    "(?: license)?(?: as published by the free software foundation)?(?: either)? "
)
_GNU_VERSIONS = {"agpl": ("3 0",), "lgpl": ("3 0", "2 1", "2 0"), "gpl": ("3 0", "2 0")}
_CREATIVE_COMMONS_CATEGORIES = {
    "by": "permissive",
    "by sa": "copyleft",
    "by nd": "restricted",
    "by nc": "restricted",
    "by nc sa": "restricted",
    "by nc nd": "restricted",
}


class LicenseRule(NamedTuple):
    """A license and the consecutive sentence ids that declare it. `id?` marks an optional id."""

    license: str
    category: str
    sentences: str


def _license_id(family: str, version: str) -> str:
    return f"{family.upper().replace(' ', '-')}-{version.replace(' ', '.')}"


def _version(version: str) -> str:
    return version.replace(" 0", "(?: 0)?") + r"\b(?! [0-9]\b)"


_GNU_GRANTS = {
    _license_id(
        family, version
    ): f"{_GRANT_PATTERN}{family}{_VERSION_PREFIX_PATTERN}{_version(version)}"
    for family, versions in _GNU_VERSIONS.items()
    for version in versions
}
# Licenses declared in a single sentence, mapped to (category, name pattern).
_NAMED_LICENSES = {
    "Apache-2.0": ("permissive", "apache(?: software)?(?: license)? 2"),
    "MIT": ("permissive", f"(?:mit|expat){_LICENSE_SUFFIX_PATTERN}"),
    "MIT-0": ("permissive", "mit (?:0|no attribution)"),
    "0BSD": ("permissive", "(?:0bsd|bsd zero clause)"),
    "BSD-3-Clause": (
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    ),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "ISC": ("permissive", f"isc{_LICENSE_SUFFIX_PATTERN}"),
    "Zlib": ("permissive", f"zlib{_LICENSE_SUFFIX_PATTERN}"),
    "BSL-1.0": ("permissive", "(?:boost software license|bsl 1 0)"),
    "MPL-2.0": ("copyleft", "mpl 2"),
    "EPL-2.0": ("copyleft", "epl 2"),
    "EPL-1.0": ("copyleft", "epl 1"),
    "EUPL-1.2": ("copyleft", "(?:eupl|european union public license) 1 2"),
    "ODbL-1.0": ("copyleft", "(?:odbl|open database license)"),
    "BUSL-1.1": ("restricted", "(?:busl|business source license) 1 1"),
    "SSPL-1.0": ("restricted", "(?:sspl|server side public license)"),
    "CC0-1.0": ("public_domain", "(?:cc0|creative commons (?:cc0|zero))"),
    "Unlicense": ("public_domain", "unlicense"),
} | {
    _license_id(f"cc {terms}", version): (
        category,
        f"cc {terms}(?: license)? {version}",
    )
    for terms, category in _CREATIVE_COMMONS_CATEGORIES.items()
    for version in ("4 0", "3 0")
}

# Regex per sentence id, matched against normalized text. A sentence gets every id it matches.
SENTENCE_PATTERNS = {
    "copyright": r"\bcopyright (?:c )?(?:19|20)[0-9]{2}\b",
    "reserved": r"\ball rights reserved\b",
    **_GNU_GRANTS,
    "gnu-unversioned": rf"{_GRANT_PATTERN}[al]?gpl\b(?!{_VERSION_PREFIX_PATTERN}[0-9])",
    "or-later": r"gpl\b.{0,120} or (?:at your option )?(?:any )?later\b",
    "gnu-no-warranty": "is distributed in the hope that it will be useful but without any warranty",
    "gnu-details": "(?:see|should have received a copy of) the [al]?gpl",
    **{
        name: rf"{_GRANT_PATTERN}{pattern}\b"
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
    "apache-terms": "(?:obtain a copy of|distributed under|see) the license (?:at|is|for the)",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software without",
    "unlicense-grant": "free and unencumbered software released into the public domain",
    "dedication": r"\bis (?:hereby )?(?:dedicated to|placed in|released into) the public domain",
    "as-is": r"is provided (?:by .{1,80} )?as is\b.{0,60}warrant",
    "no-liability": "in no event shall .{1,80} be liable",
}

# Order matters: if several rules match at the same sentence, the first takes precedence.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", "bsd-grant bsd-source bsd-binary bsd-advertising"
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd-grant bsd-source bsd-binary bsd-endorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary"),
    LicenseRule("MIT", "permissive", "mit-grant mit-notice as-is? no-liability?"),
    LicenseRule("MIT-0", "permissive", "mit-grant as-is"),
    LicenseRule("ISC", "permissive", "isc-grant as-is?"),
    LicenseRule("Unlicense", "public_domain", "unlicense-grant"),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "dedication"),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", f"{name} or-later")
        for name in _GNU_GRANTS
    ),
    *(LicenseRule(f"{name}-only", "copyleft", name) for name in _GNU_GRANTS),
    LicenseRule("LicenseRef-GNU-Unversioned", "copyleft", "gnu-unversioned"),
    *(
        LicenseRule(name, category, name)
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("LicenseRef-All-Rights-Reserved", "restricted", "reserved"),
)
# Any notice may start with these. "All rights reserved" just before a grant does not override it.
PREAMBLE = ("copyright", "reserved")
# Ordered from most to least restrictive.
CATEGORIES = ("restricted", "copyleft", "permissive", "public_domain")
