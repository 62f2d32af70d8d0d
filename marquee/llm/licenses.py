"""Licences recognised from their sentences.

A text is cut into sentences, and each is normalised to lower-case words. A known sentence
becomes its identifier; the rest is skipped. The identifiers, in the order of the text, are then
matched against the licences' rules: the sentences that a licence needs, in order.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

# Sentences of licence texts, as their authors publish them. None holds a sentence end.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-use": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "gpl-redistribute": "This program is free software:",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-redistribute": "This program is free software;",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;",
    "gpl2-version": "either version 2 of the License, or (at your option) any later version.",
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "reserved": "All rights reserved.",
    "apache-terms": "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "apache-license": "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.",
    "gpl2-licenses": "The licenses for most software are designed to take away your freedom to share and change it.",
    "gpl2-intent": "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free software--to make sure the software is free for all its users.",
    "gpl3-kind": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "gpl3-licenses": "The licenses for most software and other practical works are designed to take away your freedom to share and change the works.",
    "lgpl2-applies": "This license, the Lesser General Public License, applies to some specially designated software packages--typically libraries--of the Free Software Foundation and other authors who decide to use it.",
    "lgpl3-version": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
}

# Ways to name a licence in one sentence, and the names in use.
STATEMENTS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "this work is licensed under",
    "this software is licensed under",
    "this project is licensed under",
    "this file is licensed under",
)
NAMES = {
    "MIT": ("the MIT License", "MIT"),
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache 2.0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "MPL 2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
}

# What each licence needs, in order. Other text may stand between.
RULES = {
    "MIT": ("mit-grant", "mit-notice", "mit-warranty"),
    "ISC": ("isc-grant",),
    "BSD-2-Clause": ("bsd-grant", "bsd-source", "bsd-binary"),
    "BSD-3-Clause": ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"),
    "Apache-2.0": ("apache-use", "apache-comply"),
    "GPL-3.0": ("gpl-redistribute", "gpl3-terms"),
    "GPL-2.0": ("gpl2-redistribute", "gpl2-terms", "gpl2-version"),
    "MPL-2.0": ("mpl-subject",),
    "Unlicense": ("unlicense",),
    "all rights reserved": ("reserved",),
}

# The same for whole licence texts, as a LICENSE file holds them.
FULL_TEXTS = {
    "Apache-2.0": ("apache-terms", "apache-license"),
    "GPL-2.0": ("gpl2-licenses", "gpl2-intent"),
    "GPL-3.0": ("gpl3-kind", "gpl3-licenses"),
    "LGPL-2.1": ("lgpl2-applies",),
    "LGPL-3.0": ("lgpl3-version",),
}

# What begins the lines of a comment in source files.
_COMMENT_MARK = r"(?m)^[ \t]*(?:[#;%]+|//+|/?\*+/?|--+)[ \t]*"

# A blank line ends a sentence too: titles and copyright lines have no full stop. None ends
# after the "v." of a version.
_SENTENCE_END = r"(?<=[.!?:;])(?<!\bv\.)\s+|\n\s*\n"


def _normalised(sentence: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _known_sentences() -> dict[str, str]:
    """Identifiers of normalised sentences."""
    out = {_normalised(s): i for i, s in SENTENCES.items()}
    for licence, names in NAMES.items():
        out |= {_normalised(f"{s} {n}"): f"named-{licence}" for s in STATEMENTS for n in names}
    return out


def licence_sentences(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in its order. A sentence may run over
    several lines; where it isn't known as a whole, each of its lines is looked up. Comment marks at the
    beginning of lines don't count."""
    known = F.create_map(*(F.lit(x) for pair in _known_sentences().items() for x in pair))

    def identified(part: Column) -> Column:
        return F.try_element_at(known, F.trim(F.regexp_replace(F.lower(part), "[^a-z0-9]+", " ")))

    def in_lines(sentence: Column) -> Column:
        return F.transform(F.split(sentence, "\n"), identified)

    sentences = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), _COMMENT_MARK, ""), _SENTENCE_END)
    found = F.transform(
        sentences,
        lambda s: F.when(s.contains("\n") & identified(s).isNull(), in_lines(s)).otherwise(F.array(identified(s))),
    )
    return F.array_compact(F.flatten(found))


def licences(sentences: Column) -> Column:
    """The licences whose rules the identifiers fulfil, sorted; an empty array if none."""
    line = F.concat(F.lit(" "), F.array_join(sentences, "  "), F.lit(" "))
    rules = {name: [needed] for name, needed in RULES.items()}
    for name, needed in [*FULL_TEXTS.items(), *((name, (f"named-{name}",)) for name in NAMES)]:
        rules.setdefault(name, []).append(needed)
    matched = []
    for name, ways in sorted(rules.items()):
        fits = [line.like("%" + "%".join(f" {i} " for i in needed) + "%") for needed in ways]
        matched.append(F.when(reduce(Column.__or__, fits), F.lit(name)))
    found = F.array_compact(F.array(*matched))
    # The longer licence has all sentences of the shorter one.
    return F.when(F.array_contains(found, "BSD-3-Clause"), F.array_remove(found, "BSD-2-Clause")).otherwise(found)


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states, with the sentences that show it. A document without
    any, or without text, has empty arrays."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", licence_sentences(F.col("text")).alias("sentences"))
    return found.select("doc_id", licences(F.col("sentences")).alias("licenses"), "sentences")
