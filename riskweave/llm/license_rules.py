"""Sentence patterns for the licence scanner, and the rules that map them to licences.

Patterns match normalised sentences: lowercased, with each run of non-alphanumeric characters
replaced by one space and ``SYNONYMS`` applied. For example, ``CC BY-NC 4.0`` becomes
``cc by nc 4 0``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

# Prefilter: sentences with none of these keywords are treated as non-legal text and skipped.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "terms",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "endorse",
    "advertising",
    "misrepresent",
    "domain",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

# Regex patterns and their replacements, applied in order.
SYNONYMS = {
    "licenc": "licens",
    "gnu affero general public license|affero gpl|gnu agpl": "agpl",
    "gnu (?:lesser|library) general public license|lesser gpl|gnu lgpl": "lgpl",
    "(?:gnu )?general public license|gnu gpl": "gpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative ?commons(?: org licenses)?": "cc",
    "(?<=cc )attribution": "by",
    "non ?commercial": "nc",
    "share ?alike": "sa",
    "no ?deriv(?:s|atives|ative works)": "nd",
    r"(?:\b|(?<=gpl))(?:version |ver |v ?)(?=\d)": " ",
    " +": " ",
}

UNKNOWN = "unknown"
TITLE_PREFIX = "title:"
BODY_MARKER = "..."

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


@dataclass(frozen=True)
class LicenseRule:
    """Map an ordered sequence of ``sentences`` to a licence's SPDX identifier.

    A sentence id ending in ``?`` is optional. Unknown legal sentences may appear between the listed
    ones, and ``BODY_MARKER`` matches any number of sentences other than licence titles.
    """

    license: str
    category: str
    sentences: tuple[str, ...]


_GNU_VERSIONS = {
    "agpl": ("3.0",),
    "lgpl": ("3.0", "2.1", "2.0"),
    "gpl": ("3.0", "2.0", "1.0"),
    "gfdl": ("1.3", "1.2"),
}
_CC_TERMS = {
    "by-nc-nd": "non_commercial",
    "by-nc-sa": "non_commercial",
    "by-nc": "non_commercial",
    "by-nd": "no_derivatives",
    "by-sa": "copyleft",
    "by": "permissive",
}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")

# Phrases that distinguish a licence grant from a mere mention. "Or" continues a previous grant.
_GRANT_PATTERN = (
    r"(?:(?:under|subject to|governed by|covered by) (?:the terms (?:and conditions )?of )?"
    r"(?:either )?(?:the |an? )?|spdx license identifier |^license |(?:^|(?<=\G ))or (?:the )?)"
)
_NEGATION_PATTERN = r"(?:not|never|no longer) (?:be |been )?(?:\w+ )?|(?:not|doesn t) mean (?:\w+ ){1,6}"


def _version_pattern(version: str) -> str:
    """Build a version regex with an optional ``.0``, so ``3.0`` also matches ``3``."""
    return version.replace(".0", "(?: 0)?").replace(".", " ") + r"(?! \d\b)"


def _build_named_licenses() -> list[tuple[str, str, str]]:
    """Return (licence, category, pattern) for licences granted by name, most specific first."""
    licenses = []
    for family, versions in _GNU_VERSIONS.items():
        prefix = f"{family} (?:{family} |license )?"
        prefix += "(?:as published by the free software foundation )?(?:either )?"
        for version in versions:
            name = f"{family.upper()}-{version}"
            pattern = prefix + _version_pattern(version)
            or_later = " (?:of the license )?or (?:at your option )?(?:any )?later"
            licenses += [
                (f"{name}-or-later", "copyleft", pattern + or_later),
                (f"{name}-only", "copyleft", pattern),
            ]
        licenses.append((f"LicenseRef-{family.upper()}", "copyleft", family))
    for terms, category in _CC_TERMS.items():
        prefix = f"cc {terms.replace('-', ' ')}"
        for version in _CC_VERSIONS:
            pattern = f"{prefix} (?:license )?{_version_pattern(version)}"
            licenses.append((f"CC-{terms.upper()}-{version}", category, pattern))
        licenses.append((f"LicenseRef-CC-{terms.upper()}", category, prefix))
    return [
        *licenses,
        ("CC0-1.0", "public_domain", "cc0|cc zero|cc cc0"),
        ("Unlicense", "public_domain", "unlicense"),
        ("MIT", "permissive", "mit(?: license|(?= or |$))|expat license"),
        ("ISC", "permissive", "isc(?: license|(?= or |$))"),
        (
            "Apache-2.0",
            "permissive",
            f"apache (?:software )?(?:license )?{_version_pattern('2.0')}",
        ),
        ("BSD-3-Clause", "permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
        ("BSD-2-Clause", "permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
        ("LicenseRef-BSD", "permissive", "bsd(?: style)? license"),
        ("BSL-1.0", "permissive", "boost software license|bsl 1 0"),
        ("Zlib", "permissive", "zlib(?: license|(?= or |$))"),
        (
            "Artistic-2.0",
            "permissive",
            f"artistic (?:license )?{_version_pattern('2.0')}",
        ),
        ("MPL-2.0", "copyleft", f"mpl {_version_pattern('2.0')}"),
        ("MPL-1.1", "copyleft", f"mpl {_version_pattern('1.1')}"),
        ("EPL-2.0", "copyleft", f"epl {_version_pattern('2.0')}"),
        ("EPL-1.0", "copyleft", f"epl {_version_pattern('1.0')}"),
    ]


_NAMED_LICENSES = _build_named_licenses()

# Full licence texts, as (licence, category, title pattern, licence granted by the sample notice).
_FULL_TEXT_LICENSES = (
    ("Apache-2.0", "permissive", "apache license 2 0 january 2004", "Apache-2.0"),
    ("AGPL-3.0-only", "copyleft", "agpl 3 19 november 2007", "AGPL-3.0-or-later"),
    ("LGPL-3.0-only", "copyleft", "lgpl 3 29 june 2007", "LGPL-3.0-or-later"),
    ("LGPL-2.1-only", "copyleft", "lgpl 2 1 february 1999", "LGPL-2.1-or-later"),
    ("LGPL-2.0-only", "copyleft", "lgpl 2 june 1991", "LGPL-2.0-or-later"),
    ("GPL-3.0-only", "copyleft", "gpl 3 29 june 2007", "GPL-3.0-or-later"),
    ("GPL-2.0-only", "copyleft", "gpl 2 june 1991", "GPL-2.0-or-later"),
    ("GPL-1.0-only", "copyleft", "gpl 1 february 1989", "GPL-1.0-or-later"),
    ("GFDL-1.3-only", "copyleft", "gfdl 1 3 3 november 2008", "GFDL-1.3-or-later"),
    ("GFDL-1.2-only", "copyleft", "gfdl 1 2 november 2002", "GFDL-1.2-or-later"),
    ("MPL-2.0", "copyleft", "^mpl 2 0$", "MPL-2.0"),
    ("MPL-1.1", "copyleft", "^mpl 1 1$", "MPL-1.1"),
)

# Regex for each sentence id. Sentences of standard licence texts are matched by their opening words.
SENTENCE_PATTERNS = {
    "denial": rf"(?:{_NEGATION_PATTERN}){_GRANT_PATTERN}\w+",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "this permission notice shall be included in all copies",
    "isc_grant": (
        "permission to use copy modify and (?:or )?distribute this software for any purpose "
        "with or without fee"
    ),
    "isc_notice": "the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "boost_grant": "permission is hereby granted free of charge to any person or organization",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked",
    "psf_parties": "this license agreement is between the python software foundation",
    "artistic1_intent": "to state the conditions under which a package may be copied",
    "artistic2_intent": "the terms under which a given free software package may be copied",
    "how_to_apply": (
        r"how to (?:apply|use) (?:these terms|this license|the apache license)|^exhibit a \w+"
    ),
    "end_of_terms": "end of terms and conditions|to choose that version for the library",
    "as_is": r"software is provided (?:by (?:\w+ ){1,8})?as is",
    "public_domain": "(?:released|placed|dedicated|work is) (?:into|in|to) the public domain",
    "rights_reserved": "all rights reserved",
    "copyright": r"copyright (?:c |copyright )?\d{4}",
    **{f"{TITLE_PREFIX}{name}": title for name, _, title, _ in _FULL_TEXT_LICENSES},
    **{
        f"under:{name}": f"{_GRANT_PATTERN}(?:{pattern})"
        for name, _, pattern in _NAMED_LICENSES
    },
}


def _build_full_text_rules() -> Iterator[LicenseRule]:
    """Yield full-text rules longest first, so licences quoted in a text do not count as grants."""
    for name, category, _, notice_license in _FULL_TEXT_LICENSES:
        appendix = (
            BODY_MARKER,
            "how_to_apply",
            BODY_MARKER,
            f"under:{notice_license}",
            "unknown?",
            "rights_reserved?",
        )
        for suffix in (appendix, (BODY_MARKER, "end_of_terms"), ()):
            yield LicenseRule(name, category, (f"{TITLE_PREFIX}{name}", *suffix))


_BSD_OPENING = ("rights_reserved?", "bsd_grant", "bsd_source", "bsd_binary")

# Order matters: if several rules match at the same position, the first consumes the sentences.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_OPENING, "bsd_advertising", "bsd_endorsement", "as_is?"),
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", (*_BSD_OPENING, "bsd_endorsement", "as_is?")
    ),
    LicenseRule("BSD-2-Clause", "permissive", (*_BSD_OPENING, "as_is?")),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_notice", "as_is?")),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "as_is")),
    LicenseRule("MIT", "permissive", ("mit_grant",)),
    LicenseRule("ISC", "permissive", ("isc_grant", "isc_notice", "as_is?")),
    LicenseRule("0BSD", "permissive", ("isc_grant", "as_is?")),
    LicenseRule("Unlicense", "public_domain", ("unlicense_grant",)),
    LicenseRule("BSL-1.0", "permissive", ("boost_grant", "as_is?")),
    LicenseRule("Zlib", "permissive", ("zlib_grant", "zlib_origin", "zlib_altered")),
    LicenseRule("PSF-2.0", "permissive", ("psf_parties",)),
    LicenseRule("Artistic-1.0", "permissive", ("artistic1_intent",)),
    LicenseRule("Artistic-2.0", "permissive", ("artistic2_intent",)),
    *_build_full_text_rules(),
    *(
        LicenseRule(name, category, (f"under:{name}",))
        for name, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", ("public_domain",)),
    LicenseRule("LicenseRef-All-Rights-Reserved", "reserved", ("rights_reserved",)),
)
