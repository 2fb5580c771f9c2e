"""Licence notices in documents, recognised sentence by sentence.

Every sentence is normalised and looked up among known licence sentences;
the identifiers found in a document, in their order, are then matched
against rules.  A rule lists the sentences that a notice or licence text
holds, in order, with anything in between.  All steps are DataFrame
expressions, and both tables below are small and fixed.

A line break may end a sentence or only wrap it.  So a sentence of several
lines is looked up in every run of its lines that can begin a known one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.texts import read_texts

#: Known licence sentences: identifier and wording.
SENTENCES = {
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-notice-long": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "mit-release": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
                 'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
                 'the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and '
                 'to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-keep-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                       "portions of the Software.",
    "gpl-3.0-work": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-3.0-licensed": "Licensed under the GNU General Public License v3.0.",
    "gpl-free": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
                "Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-no-warranty": "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mpl-1.1": 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");',
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "epl-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
               "which accompanies this distribution, and is available at",
    "epl-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
               "which is available at",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                     "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                  "granted.",
    "unlicense-domain": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
                  "alter it and redistribute it freely, subject to the following restrictions:",
    "bsd-use": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
               "following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                   "products derived from this software without specific prior written permission.",
    "cc-by-4.0": "Licensed under CC BY 4.0.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-nc-nd-4.0": "Licensed under CC BY-NC-ND 4.0.",
    "cc0-1.0": "Dedicated to the public domain under CC0 1.0.",
}

#: Rules: name, SPDX identifier, and the sentences in order.
RULES = [
    ("apache-2.0 notice", "Apache-2.0", ["apache-2.0-notice"]),
    ("apache-2.0 file header", "Apache-2.0", ["apache-2.0-notice-long", "apache-compliance", "apache-copy"]),
    ("mit notice", "MIT", ["mit-release"]),
    ("mit notice, licensed", "MIT", ["mit-licensed"]),
    ("mit text", "MIT", ["mit-grant", "mit-keep-notice"]),
    ("gpl-3.0 notice", "GPL-3.0-only", ["gpl-3.0-work"]),
    ("gpl-3.0 notice, licensed", "GPL-3.0-only", ["gpl-3.0-licensed"]),
    ("gpl-3.0 file header", "GPL-3.0-or-later", ["gpl-free", "gpl-no-warranty"]),
    ("mpl-1.1 file header", "MPL-1.1", ["mpl-1.1"]),
    ("mpl-2.0 file header", "MPL-2.0", ["mpl-2.0"]),
    ("epl-1.0 file header", "EPL-1.0", ["epl-1.0"]),
    ("epl-2.0 file header", "EPL-2.0", ["epl-2.0"]),
    ("isc text", "ISC", ["isc-grant"]),
    ("isc text, and", "ISC", ["isc-grant-and"]),
    ("0bsd text", "0BSD", ["0bsd-grant"]),
    ("unlicense text", "Unlicense", ["unlicense-domain"]),
    ("zlib text", "Zlib", ["zlib-grant"]),
    ("bsd-2-clause text", "BSD-2-Clause", ["bsd-use", "bsd-source", "bsd-binary"]),
    ("bsd-3-clause text", "BSD-3-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("cc-by-4.0 notice", "CC-BY-4.0", ["cc-by-4.0"]),
    ("cc-by-sa-4.0 notice", "CC-BY-SA-4.0", ["cc-by-sa-4.0"]),
    ("cc-by-nc-4.0 notice", "CC-BY-NC-4.0", ["cc-by-nc-4.0"]),
    ("cc-by-nc-nd-4.0 notice", "CC-BY-NC-ND-4.0", ["cc-by-nc-nd-4.0"]),
    ("cc0-1.0 notice", "CC0-1.0", ["cc0-1.0"]),
]


#: The GNU licences: SPDX name, title and version.
GNU = [("GPL", "General", "1.0"), ("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Library General", "2.0"),
       ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]

for _name, _title, _version in GNU:
    _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_title} Public License"
    _by, _v = "as published by the Free Software Foundation", _version.removesuffix(".0")
    _headers = {"only": [f"{_terms} version {_v} {_by}."], "or-later": []}
    for _stop in ",;":
        for _of in (" of the License", ""):
            _headers["only"].append(f"{_terms} {_by}{_stop} version {_v}{_of}.")
            _headers["or-later"].append(f"{_terms} {_by}{_stop} either version {_v}{_of}, or (at your option) any later version.")
    for _which, _wordings in _headers.items():
        for _n, _wording in enumerate(_wordings, 1):
            if _wording not in SENTENCES.values():
                _id = f"{_name}-{_version}-{_which}-terms-{_n}".lower()
                SENTENCES[_id] = _wording
                RULES.append((f"{_name}-{_version}-{_which} file header {_n}".lower(), f"{_name}-{_version}-{_which}", [_id]))

#: Names of licences as ``stated_names`` gives them, by SPDX identifier.
NAMES = {
    "MIT": ["mit", "expat", "mit expat", "mit x11", "mit license mit"],
    "Apache-2.0": ["apache 2", "apache license 2", "apache software license 2", "asl 2"],
    "BSD-2-Clause": ["bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd", "bsd 2 clause simplified"],
    "BSD-3-Clause": ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd", "bsd 3 clause new"],
    "0BSD": ["0bsd", "zero clause bsd", "bsd zero clause"],
    "ISC": ["isc"],
    "Unlicense": ["unlicense"],
    "Zlib": ["zlib", "zlib libpng"],
    "BSL-1.0": ["boost software", "boost software license 1", "bsl 1"],
    "MPL-1.1": ["mozilla public license 1 1", "mpl 1 1"],
    "MPL-2.0": ["mozilla public license 2", "mpl 2"],
    "EPL-1.0": ["eclipse public license 1", "epl 1"],
    "EPL-2.0": ["eclipse public license 2", "epl 2"],
    "EUPL-1.2": ["european union public license 1 2", "eupl 1 2"],
    "CDDL-1.0": ["common development and distribution license 1", "cddl 1"],
    "Artistic-2.0": ["artistic license 2", "artistic 2"],
    "WTFPL": ["wtfpl", "do what the fuck you want to public"],
    "OFL-1.1": ["sil open font license 1 1", "open font license 1 1", "ofl 1 1"],
    "ODbL-1.0": ["open database", "open database license 1", "open data commons open database", "odbl", "odbl 1"],
    "CC0-1.0": ["cc0", "cc0 1", "creative commons zero 1", "creative commons cc0 1", "creative commons zero 1 universal",
                "creative commons cc0 1 universal", "cc0 1 universal"],
}
for _name, _title, _version in GNU:
    _v = _version.removesuffix(".0").replace(".", " ")
    _names = [f"gnu {_title} public license {_v}".lower(), f"{_title} public license {_v}".lower(), f"gnu {_name} {_v}".lower(), f"{_name} {_v}".lower()]
    _ways = {"only": _names, "or-later": [n + " or later" for n in _names]}
    for _which, _said in _ways.items():
        NAMES[f"{_name}-{_version}-{_which}"] = NAMES.get(f"{_name}-{_version}-{_which}", []) + _said
for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
    for _code, _title in {"by": "attribution", "by-sa": "attribution sharealike", "by-nd": "attribution noderivatives", "by-nc": "attribution noncommercial",
                          "by-nc-sa": "attribution noncommercial sharealike", "by-nc-nd": "attribution noncommercial noderivatives"}.items():
        _v, _short = _version.removesuffix(".0").replace(".", " "), _code.replace("-", " ")
        NAMES[f"CC-{_code.upper()}-{_version}"] = [f"creative commons {_title} {_v}", f"cc {_short} {_v}", f"creative commons {_short} {_v}"]

_WORKS = ("project|software|program|work|library|file|code|source code|repository|package|module|document|documentation|dataset|data|content|"
          "contents|article|text|material|book|image|images|site|website|tool|plugin|app|application|framework|crate|script|model")
#: A sentence that says under which licence a work is, up to the licence's name.
_STATES = (rf"^(?:(?:(?:this|these|the|all|our) )?(?:{_WORKS}) (?:is|are) )?(?:free software |open source )?(?:also )?"
           r"(?:(?:dual(?:ly)? )?licen[sc]ed|released|distributed|made available|available|published|provided|shared) under (?:either (?:of )?)?"
           r"(?:the terms of )?(?:the |an? )?(?:terms of the )?|^spdx license identifier ")

#: What stands before the text on a comment line.
_MARK = r"(?:#+|//+|\*+|;+|--+|%+)?"


def normalised(sentence: Column) -> Column:
    """Letters and digits of the sentence in lower case, words one space apart; ``2.0+`` becomes ``2 0 or later``."""
    later = F.when(sentence.contains("+"), F.regexp_replace(sentence, r"(?<=\d)\+(?![\p{L}\p{N}])", " or later")).otherwise(sentence)
    return F.trim(F.regexp_replace(F.lower(later), r"[^\p{L}\p{N}]+", " "))


def sentences_of(text: str = "text") -> Column:
    """Sentences of a text, which end at a mark or an empty line.

    Lines wrapped before a lower-case word or a bracket are joined; other
    line breaks stay in the sentence, as they may end it or not.
    """
    whole = F.regexp_replace(F.coalesce(text, F.lit("")), rf"\n(?<![.!?:;]\r?\n)(?<!-Identifier: [^\r\n]{{1,60}}\r?\n)[ \t]*{_MARK}[ \t]*(?=[\p{{Ll}}(])", " ")
    return F.split(whole, rf"\s(?:(?<=[.!?:;]\s)(?<!-Identifier:\s)\s*|(?<=\n)[ \t]*{_MARK}[ \t]*\r?\n\s*)")


def sentence_parts(wording: str) -> list[str]:
    """The normalised sentences that ``sentences_of`` makes of a known wording, which may hold marks inside."""
    parts = re.split(r"(?<=[.!?:;])\s+", " ".join(wording.split()))
    return [plain for part in parts if (plain := " ".join(re.findall(r"[^\W_]+", part.lower())))]


def stated_names(plain: Column) -> Column:
    """The licences that a normalised sentence says a work is under, such as ``gpl 2 or later``."""
    for pattern, put in [
        (_STATES, ""),
        ("licence", "license"),
        (r" (?:please )?(?:see|unless|as found in|which can be found|a copy of which) .*$", ""),
        (r" or (?:at your option )?(?:any )?(?:later|newer|higher)(?: versions?)?$", " or later"),
        (r" at your option$", ""), (r" new or revised\b", " new"), (r"(?<= or | and )the ", ""),
        (r" ?(?:\bversion |\bv |v)(?=\d)", " "),
        (r"(?<= \d) 0(?= |$)", ""),
        (r"\bnon commercial\b", "noncommercial"), (r"\bshare alike\b", "sharealike"), (r"\bno ?deriv(?:ative)?s?(?: works)?\b", "noderivatives"),
        (r"(?<=\d) (?:international|unported|generic)(?: public)?\b", ""),
        (r"(?<=\d)(?: license)? cc by[ a-z]* \d(?: 5)?(?= |$)", ""),
        (r"(?<=\d) only\b", ""),
        (r" licenses?(?=$| or | and )", ""),
    ]:
        plain = F.regexp_replace(plain, pattern, put)
    return F.split(F.trim(plain), r" or (?!later)|(?<!development) and ")


def readings(sentence: Column, known: list[str]) -> Column:
    """(line, plain) for the normalised sentence, or for each run of its lines that begins like a known one."""
    openings = sorted({plain.split(" ")[0] for plain in known})
    longest, most_words = max(map(len, known)), max(len(plain.split(" ")) for plain in known)

    def reading(line: Column, plain: Column) -> Column:
        return F.struct(line.cast("int").alias("line"), plain.alias("plain"))

    def runs(lines: Column) -> Column:
        def from_line(i: Column) -> Column:
            # One character more than any known sentence has: a run cut off there equals none.
            ahead = F.split(F.substring(F.array_join(F.slice(lines, i + 1, most_words), "\n"), 1, longest + 1), "\n")
            return F.transform(ahead, lambda _, n: reading(i, F.array_join(F.slice(ahead, 1, n + 1), " ")))

        starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.substring_index(lines[i], " ", 1).isin(openings) | F.concat(lines[i], F.lit(" ")).rlike(_STATES))
        return F.flatten(F.transform(starts, from_line))

    lines = F.filter(F.transform(F.split(sentence, r"[\r\n]+"), normalised), lambda line: line != "")
    several = F.flatten(F.transform(F.array(lines), lambda x: F.when(F.size(x) > 0, runs(x)).otherwise(F.array().cast("array<struct<line:int,plain:string>>"))))
    return F.when(sentence.rlike(r"[\r\n]"), several).otherwise(F.array(reading(F.lit(0), normalised(sentence))))


def find_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, str, list[str]]] = RULES,
                  names: dict[str, list[str]] = NAMES) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) and rule that it meets.

    Columns: doc_id, licence, rule, and ``sentence_ids`` and ``positions``
    of all known sentences of the document, in order.  A known wording with
    a mark inside counts as several sentences, numbered from 1.  Any other
    sentence that says that a work is under licences in ``names`` is known
    too, and is a rule of its own for each of them.  A rule whose
    sentences all belong to a longer rule that is met too is left out.
    Documents without a licence, and null texts, give no row; equal rows
    with a repeated doc_id give one.
    """
    spark = docs.sparkSession
    parts = {i: sentence_parts(wording) for i, wording in sentences.items()}
    known: dict[str, str] = {}
    for i, plains in parts.items():
        for n, plain in enumerate(plains, 1):
            known.setdefault(plain, i if len(plains) == 1 else f"{i}-{n}")
    rules = [(name, licence, [known[plain] for i in ids for plain in parts[i]]) for name, licence, ids in rules]
    # No normalised sentence begins with a sign, so these keys meet only stated names.
    wordings = list(known)
    known |= {f"={name}": f"{licence}-stated".lower() for licence, said in names.items() for name in said}
    rules += [(f"{licence} stated".lower(), licence, [f"{licence}-stated".lower()]) for licence in names]
    held = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(sentences_of()).alias("position", "sentence"))
    held = held.select("doc_id", "text_key", "position", F.explode(readings(F.col("sentence"), wordings)).alias("r"))
    plain = F.col("r.plain")
    stated = F.transform(stated_names(plain), lambda name: F.concat(F.lit("="), name))
    keys = F.when(plain.rlike(_STATES) & ~plain.isin(wordings), stated).otherwise(F.array(plain))
    held = held.select("doc_id", "text_key", "position", "r.line", F.explode(keys).alias("plain"))
    # A few hundred sentences, whatever the documents are.
    found = held.join(F.broadcast(spark.createDataFrame(list(known.items()), "plain string, sentence_id string")), "plain")
    ordered = found.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.struct("position", "line", "sentence_id"))).alias("hits"))
    ordered = ordered.withColumn("line", F.concat(F.lit(" "), F.array_join("hits.sentence_id", " "), F.lit(" ")))

    def pattern(ids: list[str]) -> str:
        return "".join(" " + i.replace(".", r"\.") + "(?= ).*" for i in ids)

    within = {name: [other for other, _, longer in rules if len(longer) > len(ids) and set(ids) <= set(longer)] for name, _, ids in rules}
    met = F.array(*[F.when(F.col("line").rlike(pattern(ids)), F.struct(F.lit(name).alias("rule"), F.lit(licence).alias("licence")))
                    for name, licence, ids in rules])
    ordered = ordered.withColumn("met", F.filter(met, lambda r: r.isNotNull()))
    longer = F.create_map(*[x for name, above in within.items() for x in (F.lit(name), F.array(*map(F.lit, above)).cast("array<string>"))])
    rows = ordered.select("doc_id", "hits", "met", F.explode_outer("met").alias("one")).filter("one IS NOT NULL")
    rows = rows.filter(~F.arrays_overlap(F.element_at(longer, F.col("one.rule")), F.col("met.rule")))
    return rows.select("doc_id", "one.licence", "one.rule", F.col("hits.sentence_id").alias("sentence_ids"), F.col("hits.position").alias("positions"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences that the documents carry, with the rule that each meets."""
    return find_licences(read_texts(spark, root))
