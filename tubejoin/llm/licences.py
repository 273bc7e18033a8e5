"""Licence scans by sentence rules.

Known sentences are looked for in the text's words alone, so neither comment
marks nor line breaks hide them, and each gives an identifier. Rules are ordered sequences of identifiers; a rule is met where
its identifiers follow one another among those of the text. All of it is one
projection of built-in functions: no shuffle, and nothing is held beyond a row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Most words of a name that a sentence leaves open.
NAME_WORDS = 15

# Sentences of public licence texts and notices, by identifier. Case, punctuation and spacing don't matter; "..." stands for a name.
SENTENCES = {
    "mit-name": ["The MIT License", "MIT License", "The MIT License (MIT)"],
    "mit-notice": ["Released under the MIT License.", "Licensed under the MIT License."],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "as-is": ["THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."],
    "isc-grant": [
        f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
        for both in ("and/or", "and")
    ],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-names": ["Neither the name of ... nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "apache-title": ["Apache License Version 2.0, January 2004"],
    "apache-notice": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "gpl-warranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."],
    "mpl-2": ["subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License, version 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "cc0": ["To the extent possible under law, ... waived all copyright and related or neighboring rights", "Licensed under CC0 1.0.", "Released under CC0 1.0.", "CC0 1.0 Universal"],
    "cc-by-sa-4": ["Licensed under CC BY-SA 4.0.", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-sa-3": ["Licensed under CC BY-SA 3.0.", "Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."],
    "cc-by-nc-4": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-4": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "reserved": ["All rights reserved."],
}

# Licence, and the identifiers that must follow one another. Where several rules start alike, the longest is met.
RULES = [
    ("MIT", ["mit-grant", "mit-condition", "as-is"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-notice"]),
    ("MPL-2.0", ["mpl-2"]),
    ("CC0-1.0", ["cc0"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-SA-3.0", ["cc-by-sa-3"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
]

# Stands in many licences' headers and between their paragraphs, so rules pass over it; it counts only where no rule is met.
NEUTRAL, NEUTRAL_NAME = "reserved", "all-rights-reserved"

# GNU licences differ in name and version only.
for _short, _name, _version in [("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]:
    _id, _full = f"{_short.lower()}{_version}", _version if "." in _version else f"{_version}.0"
    _terms, _by = f"under the terms of the GNU {_name} Public License", "as published by the Free Software Foundation"
    _notices = [f"Licensed under the GNU {_name} Public License {v}" for n in {_version, _full} for v in (f"version {n}", f"v{n}")]
    _later = ["or later", "or any later version", "or (at your option) any later version"]
    SENTENCES[f"{_id}-grant"] = [f"{_terms} {_by}, either version {_version} of the License, {_later[2]}"] + [f"{x} {y}" for x in _notices for y in _later]
    SENTENCES[f"{_id}-notice"] = [f"{_terms} {_by}, version {_version}", f"{_terms} version {_version} {_by}", *_notices]
    RULES += [(f"{_short}-{_full}-or-later", [f"{_id}-grant"]), (f"{_short}-{_full}-only", [f"{_id}-notice"])]

for _name in sorted({name for name, _ in RULES}):
    SENTENCES[f"spdx-{_name}"] = [f"SPDX-License-Identifier: {_name}"]
    RULES.append((_name, [f"spdx-{_name}"]))


def _pattern(sentence: str) -> str:
    """What finds a sentence among normalised words."""
    parts = [re.sub(r"[^a-z0-9]+", " ", part.lower()).strip() for part in sentence.split("...")]
    return f"(?: [^ ]+){{1,{NAME_WORDS}}}? ".join(parts)


def _normalised(text: Column) -> Column:
    """Lower case, with one space for each run of characters other than letters and digits, and none at either end."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order. Where several start alike, the longest counts; none does after "not"."""
    patterns = {i: sorted(map(_pattern, sentences), key=len, reverse=True) for i, sentences in SENTENCES.items()}
    every = "|".join(sorted((p for own in patterns.values() for p in own), key=len, reverse=True))
    found = F.regexp_extract_all(_normalised(text), F.lit(f"(?<![^ ])(?<!(?:^| )not )(?:{every})(?= |$)"), F.lit(0))
    return F.transform(found, lambda x: F.coalesce(*[F.when(x.rlike(f"^(?:{'|'.join(own)})$"), F.lit(i)) for i, own in patterns.items()]))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences of each row of `docs` (doc_id, text): (doc_id, licences, sentences).

    `licences` are the rules met, in order of place and each once; `sentences` the identifiers found. Both are empty for
    null and empty texts. Other columns are ignored.
    """
    rules = sorted(RULES, key=lambda r: -len(r[1]))
    pattern = "|".join(f"(?:{' '.join(ids)})(?= |$)" for _, ids in rules)
    names = F.create_map(*[F.lit(x) for name, ids in rules for x in (" ".join(ids), name)])
    found = docs.select("doc_id", F.coalesce(sentence_ids(F.col("text")), F.array().cast("array<string>")).alias("sentences"))
    telling = F.array_join(F.array_remove("sentences", NEUTRAL), " ")
    met = F.transform(F.regexp_extract_all(telling, F.lit(f"(?<![^ ])({pattern})"), F.lit(1)), lambda m: F.element_at(names, m))
    alone = (F.size(met) == 0) & F.array_contains("sentences", NEUTRAL)
    return found.select("doc_id", F.when(alone, F.array(F.lit(NEUTRAL_NAME))).otherwise(F.array_distinct(met)).alias("licences"), "sentences")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in all documents."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
