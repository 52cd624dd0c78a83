"""License detection rules, grouped in descending order of priority.

Patterns match whole words in normalized text, which is lowercased and has each run of ASCII
punctuation and whitespace replaced by a single space: "GPL-2.0+" becomes "gpl 2 0". Each entry is
a (label, keyword, pattern) tuple, where the keyword is a word that every match must contain.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


LICENSE = "licen[sc]e"
VERSION = "(?:version |ver |v ?)?"
OR_LATER = f"(?:of the {LICENSE} )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
GPL = f"(?:gnu )?general public {LICENSE}"
LGPL = f"(?:gnu )?(?:lesser|library) general public {LICENSE}"
AGPL = f"(?:gnu )?affero general public {LICENSE}"
ATTRIBUTION = "creative commons attribution"
NON_COMMERCIAL = "non ?commercial"
SHARE_ALIKE = "share ?alike"
NO_DERIVATIVES = "no ?deriv(?:s|atives|ative works)"
BSD = "redistribution and use in source and binary forms"
CLAUSES = r"(?:\S+ ){10,100}?"
SPDX = "spdx license identifier"

# Machine-readable declarations.
SPDX_TAGS = (
    ("0bsd", "spdx", f"{SPDX} 0bsd"),
    ("agpl-3.0-or-later", "spdx", f"{SPDX} agpl 3 0 or later"),
    ("agpl-3.0", "spdx", f"{SPDX} agpl 3 0(?: only)?"),
    ("apache-2.0", "spdx", f"{SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{SPDX} bsl 1 0"),
    ("cc0", "spdx", f"{SPDX} cc0 1 0"),
    ("epl-2.0", "spdx", f"{SPDX} epl 2 0"),
    ("gpl-2.0-or-later", "spdx", f"{SPDX} gpl 2 0 or later"),
    ("gpl-2.0", "spdx", f"{SPDX} gpl 2 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{SPDX} gpl 3 0 or later"),
    ("gpl-3.0", "spdx", f"{SPDX} gpl 3 0(?: only)?"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{SPDX} lgpl 3 0(?: only| or later)?"),
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("mit", "spdx", f"{SPDX} mit"),
    ("mpl-2.0", "spdx", f"{SPDX} mpl 2 0"),
    ("ncsa", "spdx", f"{SPDX} ncsa"),
    ("postgresql", "spdx", f"{SPDX} postgresql"),
    ("python-2.0", "spdx", f"{SPDX} (?:python|psf) 2 0"),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    ("x11", "spdx", f"{SPDX} x11"),
    ("zlib", "spdx", f"{SPDX} zlib"),
)

# Excerpts from the license texts.
LICENSE_TEXTS = (
    ("0bsd", "fee", "with or without fee is hereby granted the software is provided"),
    (
        "afl",
        "academic",
        f"this academic free {LICENSE} the {LICENSE} applies to any original work",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "ensure cooperation with the community in the case of network",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "artistic-1.0",
        "semblance",
        "such that the copyright holder maintains some semblance of",
    ),
    (
        "artistic-2.0",
        "establishes",
        "establishes the terms under which a given free software",
    ),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("bsd", "redistribution", BSD),
    ("bsd-2-clause", "binary", f"{BSD} {CLAUSES}distribution this software"),
    (
        "bsd-4-clause",
        "advertising",
        f"{BSD} {CLAUSES}all advertising {CLAUSES}to endorse",
    ),
    ("bsd-3-clause", "endorse", f"{BSD} {CLAUSES}to endorse"),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "busl-1.1",
        "production",
        "redistribute and make non production use of the licensed work",
    ),
    ("cc0", "affirmer", "affirmer hereby overtly fully permanently irrevocably"),
    ("cddl", "cddl", "include this cddl header in each file"),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "elastic-2.0",
        "hosted",
        "provide the software to third parties as a hosted or managed",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    (
        "fsful",
        "unlimited",
        "free software foundation gives unlimited permission to copy",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "gpl-2.0",
        "freedom",
        "licenses for most software are designed to take away your freedom",
    ),
    ("gpl-3.0", "copyleft", f"the {GPL} is a free copyleft {LICENSE} for software"),
    (
        "hpnd",
        "fee",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("libpng", "png", "the png reference library is supplied as is"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
    ),
    ("sqlite-blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "sspl-1.0",
        "service",
        "you must make the service source code available via network",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# URLs where the licenses are published.
LICENSE_URLS = (
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("artistic-2.0", "perlfoundation", "perlfoundation org artistic license 2 ?0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cecill", "cecill", "cecill info licences"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lppl", "lppl", "latex project org lppl"),
    ("mit", "mit", "opensource org licenses? mit|mit license org"),
    ("mpl-1.1", "mozilla", "mozilla org (?:en us )?mpl (?:mpl )?1 1"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("php", "php", "php net license"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
)

# Full license names.
LICENSE_NAMES = (
    ("afl", "academic", f"academic free {LICENSE}"),
    ("agpl-3.0-or-later", "affero", f"{AGPL} {BY_FSF}{VERSION}3(?: 0)? {OR_LATER}"),
    ("agpl-3.0", "affero", f"{AGPL} {BY_FSF}{VERSION}3(?: 0)?"),
    ("agpl", "affero", AGPL),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?{LICENSE} {VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {VERSION}2(?: 0)? {LICENSE}d?"),
    ("apache", "apache", f"apache (?:software )?{LICENSE}"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("artistic-1.0", "artistic", f"artistic {LICENSE} {VERSION}1 0"),
    ("artistic-2.0", "artistic", f"artistic {LICENSE} {VERSION}2 0"),
    ("blueoak", "oak", f"blue oak model {LICENSE}"),
    ("0bsd", "bsd", "(?:zero|0) clause bsd|bsd (?:zero|0) clause"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:simplified|(?:two|2) clause) bsd {LICENSE}|bsd (?:two|2) clause",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:new|revised|modified|(?:three|3) clause) bsd {LICENSE}",
    ),
    ("bsd-3-clause", "bsd", "bsd (?:three|3) clause"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:original|(?:four|4) clause) bsd {LICENSE}|bsd (?:four|4) clause",
    ),
    ("bsd", "bsd", f"bsd (?:style )?{LICENSE}d?"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("busl-1.1", "business", f"business source {LICENSE}"),
    ("cc-by-nc-nd", "commons", f"{ATTRIBUTION} {NON_COMMERCIAL} {NO_DERIVATIVES}"),
    ("cc-by-nc-sa", "commons", f"{ATTRIBUTION} {NON_COMMERCIAL} {SHARE_ALIKE}"),
    ("cc-by-nc", "commons", f"{ATTRIBUTION} {NON_COMMERCIAL}"),
    ("cc-by-nd", "commons", f"{ATTRIBUTION} {NO_DERIVATIVES}"),
    ("cc-by-sa", "commons", f"{ATTRIBUTION} {SHARE_ALIKE}"),
    ("cc-by", "commons", ATTRIBUTION),
    ("cc-by-nc", "namensnennung", "commons namensnennung nicht ?kommerziell"),
    (
        "cc-by-sa",
        "namensnennung",
        "commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by", "namensnennung", "commons namensnennung"),
    ("cc-by-nc", "commerciale", f"{ATTRIBUTION} pas d[ ’]utilisation commerciale"),
    ("cc-by-sa", "partage", f"{ATTRIBUTION} partage dans les mêmes conditions"),
    ("cc-by-nc", "atribución", "commons atribución no ?comercial"),
    ("cc-by-sa", "atribución", "commons atribución compartir ?igual"),
    ("cc-by", "atribución", "commons atribución"),
    ("cc0", "commons", "creative commons (?:zero|cc0|public domain dedication)"),
    ("cddl", "development", f"common development and distribution {LICENSE}"),
    ("cdla-permissive", "permissive", f"community data {LICENSE} agreement permissive"),
    ("cdla-sharing", "sharing", f"community data {LICENSE} agreement sharing"),
    (
        "cecill",
        "cecill",
        f"cecill (?:[bc] )?(?:free software )?{LICENSE}|licence cecill",
    ),
    ("commons-clause", "clause", f"commons clause {LICENSE} condition"),
    ("cpal", "attribution", f"common public attribution {LICENSE}"),
    ("cpl", "common", f"common public {LICENSE}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("ecl", "educational", f"educational community {LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {LICENSE}"),
    ("elastic-2.0", "elastic", f"elastic {LICENSE} {VERSION}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {LICENSE} {VERSION}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {LICENSE} {VERSION}2 0"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("eupl", "european", f"european union public {LICENSE}"),
    ("fal", "art", f"free art {LICENSE}|licence art libre"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {LICENSE}"),
    ("gpl-1.0", "general", f"{GPL} {BY_FSF}(?:version |v ?)1(?: 0)?"),
    ("gpl-2.0-or-later", "general", f"{GPL} {BY_FSF}{VERSION}2(?: 0)? {OR_LATER}"),
    ("gpl-2.0", "general", f"{GPL} {BY_FSF}{VERSION}2(?: 0)?|version 2 of the {GPL}"),
    ("gpl-3.0-or-later", "general", f"{GPL} {BY_FSF}{VERSION}3(?: 0)? {OR_LATER}"),
    ("gpl-3.0", "general", f"{GPL} {BY_FSF}{VERSION}3(?: 0)?|version 3 of the {GPL}"),
    ("gpl", "general", GPL),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("ipl", "ibm", f"ibm public {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("lgpl-2.0", "general", f"{LGPL} {BY_FSF}{VERSION}2(?: 0)?"),
    ("lgpl-2.1", "general", f"{LGPL} {BY_FSF}{VERSION}2 1"),
    ("lgpl-3.0", "general", f"{LGPL} {BY_FSF}{VERSION}3(?: 0)?"),
    ("lgpl-2.0-or-later", "general", f"{LGPL} {BY_FSF}{VERSION}2(?: 0)? {OR_LATER}"),
    ("lgpl-2.1-or-later", "general", f"{LGPL} {BY_FSF}{VERSION}2 1 {OR_LATER}"),
    ("lgpl-3.0-or-later", "general", f"{LGPL} {BY_FSF}{VERSION}3(?: 0)? {OR_LATER}"),
    ("lgpl", "general", LGPL),
    ("lpl", "lucent", f"lucent public {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("miros", "miros", f"miros {LICENSE}"),
    ("mit-0", "attribution", "mit no attribution"),
    (
        "mit",
        "mit",
        f"mit (?:style |x11 )?{LICENSE}d?|{LICENSE}d? (?:under (?:the )?)?mit",
    ),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE} {VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {LICENSE} {VERSION}2(?: 0)?"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("mulan", "mulan", f"mulan (?:permissive software {LICENSE}|psl)"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("odbl", "database", f"open database {LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {LICENSE}"),
    ("ofl-1.1", "font", f"(?:sil )?open font {LICENSE}"),
    ("ogl-canada", "canada", f"open government {LICENSE} canada"),
    ("ogl-uk", "government", f"open government {LICENSE}"),
    ("oldap", "openldap", f"openldap public {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("osl", "software", f"open software {LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("python-2.0", "python", f"python software foundation {LICENSE}"),
    ("qpl", "q", f"q public {LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("ruby", "ruby", f"ruby {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat {LICENSE}"),
    ("spl", "sun", f"sun public {LICENSE}"),
    ("sspl-1.0", "server", f"server side public {LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl", "universal", f"universal permissive {LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    ("w3c", "w3c", f"w3c (?:software )?(?:and document )?(?:notice and )?{LICENSE}"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
)

ABBREVIATIONS = (
    ("agpl-3.0", "agpl", f"agpl {VERSION}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("agpl", "agpl", "agpl"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc0", "cc0", "cc0"),
    ("cddl", "cddl", f"cddl {VERSION}1 [01]"),
    ("epl-1.0", "epl", f"epl {VERSION}1 0"),
    ("epl-2.0", "epl", f"epl {VERSION}2 0"),
    ("eupl", "eupl", "eupl"),
    ("gfdl", "gfdl", "gfdl"),
    ("gpl-2.0-or-later", "gpl", f"gpl {VERSION}2(?: 0)? {OR_LATER}"),
    ("gpl-2.0-or-later", "gplv2", f"gplv2 {OR_LATER}"),
    ("gpl-2.0", "gpl", f"gpl {VERSION}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0-or-later", "gpl", f"gpl {VERSION}3(?: 0)? {OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3", f"gplv3 {OR_LATER}"),
    ("gpl-3.0", "gpl", f"gpl {VERSION}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("lgpl-2.1", "lgpl", f"lgpl {VERSION}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgpl", f"lgpl {VERSION}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("lgpl", "lgpl", "lgpl"),
    ("mpl-1.1", "mpl", f"mpl {VERSION}1 1"),
    ("mpl-2.0", "mpl", f"mpl {VERSION}2(?: 0)?"),
    ("odbl", "odbl", "odbl"),
    ("ofl-1.1", "ofl", f"ofl {VERSION}1 1"),
    ("sspl-1.0", "sspl", "sspl"),
    ("wtfpl", "wtfpl", "wtfpl"),
)

# Rights notices that do not name a specific license or version.
NOTICES = (
    (
        "confidential",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("creative-commons", "commons", f"creative commons {LICENSE}"),
    ("eula", "agreement", f"end user {LICENSE} agreement"),
    ("gpl", "gpl", f"(?:gnu|under the) gpl|gpl {LICENSE}d?"),
    (
        "no-mining",
        "mining",
        "(?:not be used|reserved including those) for text and data mining",
    ),
    ("no-redistribution", "redistributed", r"may not be (?:\S+ ){0,5}redistributed"),
    ("no-redistribution", "reproduced", r"no part of this \S+ may be reproduced"),
    (
        "no-redistribution",
        "prohibited",
        r"unauthori[sz]ed copying (?:\S+ ){0,9}prohibited",
    ),
    ("non-commercial", "only", f"for {NON_COMMERCIAL} (?:use|purposes) only"),
    ("personal-use", "personal", "for personal use only"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:into|in|to) the public domain",
    ),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "réservés", "tous droits réservés"),
    ("reserved", "reservados", "todos (?:los derechos|os direitos) reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("some-reserved", "reserved", "some rights reserved"),
)

# Every occurrence of these phrases is reported, even inside a higher-priority match.
MARKER_PHRASES = (
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)
MARKER_PRIORITY = 0

RULES = tuple(
    Rule(*entry, priority, confidence)
    for entries, priority, confidence in (
        (SPDX_TAGS, 6, 1.0),
        (LICENSE_TEXTS, 5, 0.98),
        (LICENSE_URLS, 4, 0.95),
        (LICENSE_NAMES, 3, 0.9),
        (ABBREVIATIONS, 2, 0.8),
        (NOTICES, 1, 0.7),
        (MARKER_PHRASES, MARKER_PRIORITY, 0.6),
    )
    for entry in entries
)
