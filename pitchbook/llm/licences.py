"""Recognising licences by their sentences.

Known sentences have identifiers.  A text is read sentence by sentence, the
identifiers of the known ones form a sequence, and rules name the licence that
an uninterrupted run of identifiers stands for.  Longer rules come first, so
the full text of a licence isn't taken for a shorter one that it contains.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.llm.tables import read_texts

#: Sentences in normal form (see ``normal_form``) with their identifiers; ``@`` stands for any words.  Those of the form
#: ``@ under ... @`` are short notices: a sentence may hold several, and of two that begin alike the longer one counts.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including without "
    "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
    "and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied @",
    "mit-named": "@ under the mit license @",
    "mit-title": "the mit license",
    "apache-2-named": "@ under the apache license version 2 0 @",
    "apache-2-header": "licensed under the apache license version 2 0 the license",
    "apache-2-use": "you may not use this file except in compliance with the license",
    "apache-2-copy": "you may obtain a copy of the license at @",
    "gpl-named": "@ under the gnu general public license @",
    "gpl-2-named": "@ under the gnu general public license version 2 @",
    "gpl-3-named": "@ under the gnu general public license version 3 @",
    "gpl-free": "this program is free software",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published "
    "by the free software foundation",
    "gpl-2-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as "
    "published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-3-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as "
    "published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-2-later": "either version 2 of the license or at your option any later version",
    "gpl-3-later": "either version 3 of the license or at your option any later version",
    "lgpl-named": "@ under the gnu lesser general public license @",
    "lgpl-2.1-named": "@ under the gnu lesser general public license version 2 1 @",
    "lgpl-3-named": "@ under the gnu lesser general public license version 3 @",
    "agpl-3-named": "@ under the gnu affero general public license version 3 @",
    "agpl-3-terms": "you can redistribute it and or modify it under the terms of the gnu affero general public license as "
    "published by the free software foundation either version 3 of the license or at your option any later version",
    "isc-named": "@ under the isc license @",
    "isc-title": "isc license",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-2-named": "@ under the bsd 2 clause license @",
    "bsd-3-named": "@ under the bsd 3 clause license @",
    "bsd-2-title": "bsd 2 clause license",
    "bsd-3-title": "bsd 3 clause license",
    "bsd-use": "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and "
    "the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions "
    "and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of @ may be used to endorse or promote products derived from this software without "
    "specific prior written permission",
    "mpl-2-header": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-2-named": "@ under the mozilla public license version 2 0 @",
    "cc-by-named": "@ under cc by @",
    "cc-by-sa-named": "@ under cc by sa @",
    "cc-by-nc-named": "@ under cc by nc @",
    "cc-by-nd-named": "@ under cc by nd @",
    "cc-by-nc-sa-named": "@ under cc by nc sa @",
    "cc-by-nc-nd-named": "@ under cc by nc nd @",
    "cc-by-4-named": "@ under cc by 4 0 @",
    "cc-by-sa-4-named": "@ under cc by sa 4 0 @",
    "cc-by-nc-4-named": "@ under cc by nc 4 0 @",
    "cc-by-nd-4-named": "@ under cc by nd 4 0 @",
    "cc-by-nc-sa-4-named": "@ under cc by nc sa 4 0 @",
    "cc-by-nc-nd-4-named": "@ under cc by nc nd 4 0 @",
    "cc0-named": "@ under cc0 @",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

#: Other names that short notices and titles use for the same licence, in normal form.
OTHER_NAMES = {
    "mit-title": ("mit license",),
    "isc-title": ("the isc license",),
    "bsd-2-title": ("the 2 clause bsd license",),
    "bsd-3-title": ("the 3 clause bsd license", "new bsd license"),
    "apache-2-named": ("apache license 2 0", "apache license v2 0", "apache 2 0"),
    "gpl-named": ("gnu gpl", "gpl"),
    "gpl-2-named": ("gnu general public license v2", "gnu gpl version 2", "gnu gpl v2", "gpl version 2", "gpl v2", "gplv2", "gpl 2 0"),
    "gpl-3-named": ("gnu general public license v3", "gnu gpl version 3", "gnu gpl v3", "gpl version 3", "gpl v3", "gplv3", "gpl 3 0"),
    "lgpl-named": ("gnu lgpl", "lgpl"),
    "lgpl-2.1-named": ("gnu lesser general public license v2 1", "lgpl version 2 1", "lgpl v2 1", "lgplv2 1", "lgpl 2 1"),
    "lgpl-3-named": ("gnu lesser general public license v3", "lgpl version 3", "lgpl v3", "lgplv3", "lgpl 3 0"),
    "agpl-3-named": ("gnu affero general public license v3", "gnu agpl version 3", "agpl version 3", "agpl v3", "agplv3", "agpl 3 0"),
    "mpl-2-named": ("mozilla public license v 2 0", "mozilla public license 2 0", "mpl 2 0"),
    "bsd-2-named": ("2 clause bsd license", "simplified bsd license"),
    "bsd-3-named": ("3 clause bsd license", "new bsd license", "revised bsd license"),
}

#: Licences with the run of sentences that shows them, in the order in which the rules are tried.
RULES = (
    ("BSD-3-Clause", ("bsd-3-title", "bsd-use", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-2-title", "bsd-use", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-use", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-use", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-title", "mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-2-header", "apache-2-use", "apache-2-copy")),
    ("Apache-2.0", ("apache-2-header", "apache-2-use")),
    ("Apache-2.0", ("apache-2-header",)),
    ("Apache-2.0", ("apache-2-named",)),
    ("MIT", ("mit-named",)),
    ("MIT", ("mit-title",)),
    ("GPL-3.0", ("gpl-3-named",)),
    ("GPL-2.0", ("gpl-2-named",)),
    ("GPL-3.0", ("gpl-free", "gpl-3-terms")),
    ("GPL-3.0", ("gpl-free", "gpl-terms", "gpl-3-later")),
    ("GPL-3.0", ("gpl-3-terms",)),
    ("GPL-3.0", ("gpl-terms", "gpl-3-later")),
    ("GPL-2.0", ("gpl-free", "gpl-2-terms")),
    ("GPL-2.0", ("gpl-free", "gpl-terms", "gpl-2-later")),
    ("GPL-2.0", ("gpl-2-terms",)),
    ("GPL-2.0", ("gpl-terms", "gpl-2-later")),
    ("GPL", ("gpl-free", "gpl-terms")),
    ("GPL", ("gpl-terms",)),
    ("GPL", ("gpl-named",)),
    ("AGPL-3.0", ("gpl-free", "agpl-3-terms")),
    ("AGPL-3.0", ("agpl-3-terms",)),
    ("AGPL-3.0", ("agpl-3-named",)),
    ("LGPL-2.1", ("lgpl-2.1-named",)),
    ("LGPL-3.0", ("lgpl-3-named",)),
    ("LGPL", ("lgpl-named",)),
    ("ISC", ("isc-title", "isc-grant", "as-is")),
    ("ISC", ("isc-title", "isc-grant")),
    ("ISC", ("isc-grant", "as-is")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-named",)),
    ("ISC", ("isc-title",)),
    ("BSD-2-Clause", ("bsd-2-named",)),
    ("BSD-3-Clause", ("bsd-3-named",)),
    ("BSD-2-Clause", ("bsd-2-title",)),
    ("BSD-3-Clause", ("bsd-3-title",)),
    ("MPL-2.0", ("mpl-2-header",)),
    ("MPL-2.0", ("mpl-2-named",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa-4-named",)),
    ("CC-BY-NC-ND-4.0", ("cc-by-nc-nd-4-named",)),
    ("CC-BY-ND-4.0", ("cc-by-nd-4-named",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-named",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-named",)),
    ("CC-BY-4.0", ("cc-by-4-named",)),
    ("CC-BY-NC-SA", ("cc-by-nc-sa-named",)),
    ("CC-BY-NC-ND", ("cc-by-nc-nd-named",)),
    ("CC-BY-ND", ("cc-by-nd-named",)),
    ("CC-BY-NC", ("cc-by-nc-named",)),
    ("CC-BY-SA", ("cc-by-sa-named",)),
    ("CC-BY", ("cc-by-named",)),
    ("CC0-1.0", ("cc0-named",)),
    ("Unlicense", ("unlicense",)),
)

#: A sentence ends at a full stop, colon, semicolon, question or exclamation mark before white space, or at an empty line,
#: which may hold comment signs.  A run of signs is tried once, from its start.  The full stop of ``v. 2.0`` ends none, nor
#: does the colon of a licence tag.
SENTENCE_END = re.compile(r"(?<![.:;?!])[.:;?!]++(?<!\b[vV]\.)(?<!License-Identifier:)\s+|\n[\s#*/]*\n|\Z")
NOT_WORD = re.compile(r"[^a-z0-9]+")

#: Each known sentence holds one of these, so others needn't be looked up.
CUES = ("licen", "software", "copyright", "redistribution", "under cc", "neither the name", "gpl", "mpl", "apache")


def _exact_sentences() -> dict[str, str]:
    """Identifiers of the sentences that are known word for word."""
    exact = {sentence: name for name, sentence in SENTENCES.items() if "@" not in sentence}
    return exact | {other: name for name in exact.values() for other in OTHER_NAMES.get(name, ())}


def _notices() -> dict[str, str]:
    """What short notices say after ``under``, with their identifiers."""
    notices = {
        sentence[len("@ under ") : -len(" @")].removeprefix("the "): name
        for name, sentence in SENTENCES.items()
        if sentence.startswith("@ under ") and sentence.endswith(" @")
    }
    return notices | {other: name for name in notices.values() for other in OTHER_NAMES.get(name, ())}


def _tags() -> dict[str, str]:
    """Licences as a tag such as ``SPDX-License-Identifier: MIT`` names them, with the short notice that says the same."""
    names = set(NOTICES.values()) | {"unlicense"}
    return {normal_form(licence): rule[0] for licence, rule in RULES if len(rule) == 1 and rule[0] in names}


def normal_form(sentence: str) -> str:
    """A sentence in lower case with single spaces between its words and numbers."""
    return NOT_WORD.sub(" ", sentence.lower()).strip()


EXACT, NOTICES = _exact_sentences(), _notices()
TAGS = _tags()
OPEN = [
    (name, re.compile(re.escape(sentence).replace("@\\ ", "(?:.* )?").replace("\\ @", "(?: .*)?").replace("@", ".*")))
    for name, sentence in SENTENCES.items()
    if "@" in sentence and name not in NOTICES.values()
]
#: Where short notices and tags begin.
OPENING = re.compile(r"\b(?:under|spdx license identifier)\b")
#: A denial just before ``under``, as in ``not released under``.
DENIED = re.compile(r"\b(?:not|never|no longer)(?: [a-z]+){0,2} $")
DENIAL_LENGTH = 60


def _one_of(names: dict[str, str]) -> re.Pattern:
    """One of ``names``, the longest first, maybe after words as in ``under the terms of either the MIT License or ...``."""
    longest_first = "|".join(sorted(names, key=len, reverse=True))
    return re.compile(rf"(?: (?:the|a|an|terms|conditions|of|both|either|and|or|only|later))* ({longest_first})\b")


NOTICE, TAG = _one_of(NOTICES), _one_of(TAGS)


def notice_names(plain: str) -> list[str]:
    """The identifiers of the short notices and tags in a sentence in normal form, in order; denied notices don't count."""
    names, at = [], 0
    while opening := OPENING.search(plain, at):
        at = opening.end()
        known, form = (NOTICES, NOTICE) if opening[0] == "under" else (TAGS, TAG)
        if DENIED.search(plain[max(0, opening.start() - DENIAL_LENGTH) : opening.start()]):
            continue
        while notice := form.match(plain, at):
            names.append(known[notice[1]])
            at = notice.end()
    return names


def sentence_names(sentence: str) -> list[str]:
    """The identifier of a known sentence, or those of all short notices in it; empty for an unknown one."""
    lower = sentence.lower()
    if not any(cue in lower for cue in CUES):
        return []
    plain = normal_form(sentence)
    name = EXACT.get(plain) or next((name for name, form in OPEN if form.fullmatch(plain)), None)
    return [name] if name else notice_names(plain)


def sentence_name(sentence: str) -> str | None:
    """The first identifier of a known sentence, else None."""
    return next(iter(sentence_names(sentence)), None)


def named_licences(text: str | None) -> list[tuple[str, int, int]]:
    """Licences that a text shows, in order, with the start and end (exclusive) of the sentences that show them.

    Unknown sentences, such as copyright lines, don't part a run of known
    ones.  The first rule that fits the sentences at a place wins, and its
    sentences aren't used again.  Null and empty texts have no licence.
    """
    lower = (text or "").lower()
    if not any(cue in lower for cue in CUES):
        return []
    known, start = [], 0
    for end in SENTENCE_END.finditer(text):
        known += [(name, start, end.start()) for name in sentence_names(text[start : end.start()])]
        start = end.end()
    found, k = [], 0
    while k < len(known):
        names = tuple(name for name, _, _ in known[k : k + LONGEST_RULE])
        licence, n = next(((licence, len(rule)) for licence, rule in RULES if names[: len(rule)] == rule), (None, 1))
        if licence:
            found.append((licence, known[k][1], known[k + n - 1][2]))
        k += n
    return found


LONGEST_RULE = max(len(rule) for _, rule in RULES)


def find_licences(text: Column) -> Column:
    """Column version of :func:`named_licences`: an array of structs ``licence``, ``start``, ``end``."""

    @F.pandas_udf("array<struct<licence: string, start: int, end: int>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[dict(zip(("licence", "start", "end"), x)) for x in named_licences(t)] for t in texts], dtype=object
        )

    return of(text)


def document_licences_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the distinct licences it names, in order, and where it names them."""
    found = read_texts(spark, root, "documents").select("doc_id", find_licences(F.col("text")).alias("found"))
    return found.select("doc_id", F.array_distinct(F.col("found.licence")).alias("licences"), "found")
