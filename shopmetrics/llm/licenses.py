"""Licences recognised from the sentences of their notices.

Licence notices are assembled from a small stock of standard sentences. Each
sentence of a text is normalised and looked up in that stock; ordered rules then
read the sequence of known sentences as licences. Everything runs as built-in
column functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Standard sentences of licence notices, by identifier.
SENTENCES = {
    1: "Licensed under the Apache License, Version 2.0.",
    2: 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
       "compliance with the License.",
    3: "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    4: "Unless required by applicable law or agreed to in writing, software distributed under the License is "
       'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    5: "See the License for the specific language governing permissions and limitations under the License.",
    10: "Released under the MIT License.",
    11: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    12: "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    20: "This work is licensed under the GNU General Public License, version 3.",
    21: "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    22: "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    23: "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
        "your option) any later version.",
    24: "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    25: "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    26: "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    27: "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License version 2 as published by the Free Software Foundation.",
    28: "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; version 2 of the License.",
    29: "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License version 3 as published by the Free Software Foundation.",
    30: "Licensed under CC BY-NC 4.0.",
    31: "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    32: "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    33: "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    40: "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    41: "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    42: "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
    43: "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    44: "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement:",
    45: "The name of the author may not be used to endorse or promote products derived from this software without "
        "specific prior written permission.",
    50: "All rights reserved.",
    # The version number behind "v." counts as a sentence of its own.
    60: "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    61: "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    62: "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    63: "This is free and unencumbered software released into the public domain.",
}

# Names that short notices give a licence, as in "Licensed under the MIT License." The first is its SPDX identifier.
NAMES = {
    100: ("Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"),
    101: ("MIT", "MIT License"),
    102: ("BSD-3-Clause", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    103: ("BSD-2-Clause", "BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    104: ("GPL-3.0", "GPL-3.0-only", "GPLv3", "GNU GPLv3", "GNU GPL v3", "GNU GPL v3.0", "GNU General Public License v3.0",
          "GNU General Public License, version 3", "GNU General Public License version 3.0"),
    105: ("GPL-2.0", "GPL-2.0-only", "GPLv2", "GNU GPLv2", "GNU GPL v2", "GNU GPL v2.0", "GNU General Public License v2.0",
          "GNU General Public License, version 2", "GNU General Public License version 2.0"),
    106: ("GPL-3.0-or-later",),
    107: ("GPL-2.0-or-later",),
    108: ("LGPL-3.0", "LGPL-3.0-only", "LGPLv3", "GNU LGPLv3", "GNU LGPL v3", "GNU Lesser General Public License v3.0",
          "GNU Lesser General Public License, version 3"),
    109: ("LGPL-2.1", "LGPL-2.1-only", "LGPLv2.1", "GNU LGPL v2.1", "GNU Lesser General Public License v2.1",
          "GNU Lesser General Public License, version 2.1"),
    110: ("LGPL-3.0-or-later",),
    111: ("LGPL-2.1-or-later",),
    112: ("AGPL-3.0", "AGPL-3.0-only", "AGPLv3", "GNU AGPLv3", "GNU AGPL v3", "GNU Affero General Public License v3.0",
          "GNU Affero General Public License, version 3"),
    113: ("AGPL-3.0-or-later",),
    114: ("MPL-2.0", "MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
    115: ("ISC", "ISC License"),
    116: ("Unlicense", "The Unlicense"),
    117: ("CC0-1.0", "CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"),
    118: ("CC-BY-4.0", "CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    119: ("CC-BY-SA-4.0", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    120: ("CC-BY-NC-4.0", "CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    121: ("CC-BY-ND-4.0", "CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
    122: ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0",
          "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    123: ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0",
          "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
}

# Licences and the run of sentences that states each. The first rule that
# applies takes its sentences, so longer runs come before the runs they contain.
RULES = [
    ("Apache-2.0", (2, 3, 4, 5)),
    ("Apache-2.0", (2,)),
    ("Apache-2.0", (1,)),
    ("MIT", (11, 12)),
    ("MIT", (10,)),
    ("BSD-4-Clause", (40, 41, 42, 44, 43)),
    ("BSD-3-Clause", (40, 41, 42, 43)),
    ("BSD-3-Clause", (40, 41, 42, 45)),
    ("BSD-2-Clause", (40, 41, 42)),
    ("GPL-3.0-or-later", (21,)),
    ("GPL-2.0-or-later", (22,)),
    ("GPL-2.0", (27,)),
    ("GPL-2.0", (28,)),
    ("GPL-3.0", (29,)),
    ("GPL-3.0", (20,)),
    ("CC-BY-NC-4.0", (30,)),
    ("CC-BY-NC-4.0", (32,)),
    ("CC-BY-SA-4.0", (33,)),
    ("CC-BY-4.0", (31,)),
    ("proprietary", (50,)),
    ("LGPL-2.1-or-later", (23,)),
    ("LGPL-3.0-or-later", (24,)),
    ("LGPL-3.0-or-later", (26,)),
    ("AGPL-3.0-or-later", (25,)),
    ("MPL-2.0", (60,)),
    ("ISC", (61,)),
    ("ISC", (62,)),
    ("Unlicense", (63,)),
    *[(names[0], (number,)) for number, names in NAMES.items()],
]

# Every known sentence holds one of these; other texts need no closer look.
_SIGNS = ("licen", "copyright", "redistribution", "rights reserved", "public domain", "released under",
          "distributed under", "available under")
# The openings of short notices, which all mean the same, in normalised text.
_OPENING = (r"^(?:(?:this|the) [a-z]+ is )?(?:(?:licensed|released|distributed|available|made available) under "
            r"(?:the terms of )?(?:the |an? )?|spdx license identifier )")
# Places where a notice names its own holder or kind of work, in normalised text, and what stands for all of them.
# A holder such as "Example Inc." ends a sentence of its own, so only what follows the name counts.
_VARIABLE = ((r"^(?:neither the names? of .{1,200}? )?nor the names? of (?:its|their|the|any) (?:other )?contributors ",
              "nor the names of its contributors "),
             (r"^this (?:file|module|software|package|script|code|application|driver) is free software ",
              "this program is free software "))
_TAG = "spdx-license-identifier:"
_SENTENCE_END = r"[.!?:]+(?=\s|$)|\n[ \t\r]*\n"
_SENTENCE, _LINE = "\x01", "\x02"


def _normalised(sentence: str) -> str:
    sentence = re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()
    for pattern, usual in ((_OPENING, "under "), *_VARIABLE):
        sentence = re.sub(pattern, usual, sentence)
    return sentence


def _uniform(sentence: Column) -> Column:
    """A normalised sentence with the usual wording where notices differ."""
    for pattern, usual in ((_OPENING, "under "), *_VARIABLE):
        sentence = F.regexp_replace(sentence, pattern, usual)
    return sentence


def _known_sentences(text: Column) -> Column:
    """Identifiers of the known sentences of a lower-case text, in order."""
    known = {_normalised(f"Licensed under {name}"): number for number, names in NAMES.items() for name in names}
    known |= {_normalised(sentence): number for number, sentence in SENTENCES.items()}
    # "This program is free software:" ends a sentence when it is written with a colon.
    known |= {_normalised(re.split("(?<=is free software)[:;]", sentence)[-1]): number
              for number, sentence in SENTENCES.items()}
    text = F.replace(text, F.lit(_TAG), F.lit(_TAG[:-1]))  # its colon ends no sentence
    number_of = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    marked = F.regexp_replace(F.regexp_replace(text, _SENTENCE_END, _SENTENCE), "\n", _LINE)
    plain = F.regexp_replace(marked, rf"[^\p{{L}}\p{{N}}{_SENTENCE}{_LINE}]+", " ")

    def numbers(parts: Column) -> Column:
        parts = F.transform(parts, lambda s: _uniform(F.trim(F.regexp_replace(s, f"[ {_LINE}]+", " "))))
        return F.transform(F.filter(parts, lambda s: s.isin(list(known))), lambda s: F.element_at(number_of, s))

    # A line repeats what the sentences show, unless it stood inside an unfinished one.
    return F.transform(F.array(plain), lambda p: F.transform(
        F.array(F.struct(numbers(F.split(p, _SENTENCE)).alias("whole"),
                         numbers(F.split(p, f"[{_SENTENCE}{_LINE}]")).alias("lines"))),
        lambda n: F.concat(n["whole"], F.array_except(n["lines"], n["whole"])))[0])[0]


def recognise_licenses(docs: DataFrame) -> DataFrame:
    """Add ``licenses`` and ``license_sentences`` to every document.

    Sentences end at a full stop, an exclamation or question mark or a colon
    before white space, or at an empty line, so that wrapped notices stay whole.
    A notice on a line of its own counts too, even between unfinished sentences.
    Case, punctuation and comment marks are ignored, and so is who a notice names
    as its holder. "All rights reserved." counts as proprietary unless the next
    known sentence states a licence. ``licenses`` lists each
    licence once, in the order of the text; ``license_sentences`` holds the
    known sentences that no rule explains. Both are empty arrays for null and
    empty texts and for texts without a notice. Columns of these names are
    replaced.
    """
    text = F.lower("text")
    signs = F.lit(False)
    for sign in _SIGNS:
        signs = signs | F.contains(text, F.lit(sign))
    found = F.when(signs, _known_sentences(text)).otherwise(F.array().cast("array<int>"))
    sequence = F.array_join(F.transform(found, lambda n: F.concat(F.lit("<"), n.cast("string"), F.lit(">"))), "")
    for name, numbers in RULES:
        sequence = F.replace(sequence, F.lit("".join(f"<{n}>" for n in numbers)), F.lit(f"[{name}]"))
    # "All rights reserved." usually opens a notice that then grants rights.
    sequence = F.regexp_replace(sequence, r"(?:\[proprietary\])+(?=\[(?!proprietary))", "")
    return (docs.withColumn("license_sentences", sequence)
            .withColumn("licenses", F.array_distinct(
                F.regexp_extract_all("license_sentences", F.lit(r"\[([^\]]+)\]"), F.lit(1))))
            .withColumn("license_sentences", F.transform(
                F.regexp_extract_all("license_sentences", F.lit(r"<(\d+)>"), F.lit(1)), lambda n: n.cast("int"))))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return recognise_licenses(docs).select("doc_id", "licenses", "license_sentences")
