"""Licences of files, from the licence texts and notices in them and from the folders above them.

A file's words are compared with known licences: whole texts, the headers that they
ask for, and one-sentence notices. Every window of a file that is as long as a
template is compared with it, by the cosine of sparse TF-IDF vectors, so line breaks,
comment marks and the text around a notice do not matter. A file without a notice has
the licences of the licence file in the nearest folder above it, found by joining the
distinct folders with their ancestors.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import stored

SIMILARITY = 0.75
WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
TEXTS = Path(__file__).parent / "license_texts"
GNU_HEADER = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation, "
    "either version {2} of the License, or (at your option) any later version. This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details."
)
# SPDX identifier and the header that the licence asks for in each file.
HEADERS = (
    ("GPL-2.0", GNU_HEADER.format("program", "General Public License", "2")),
    ("GPL-3.0", GNU_HEADER.format("program", "General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_HEADER.format("program", "Affero General Public License", "3")),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at '
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.',
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
)
# SPDX identifier and the notice that the licence, or common usage, gives for it.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
)
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"


def license_texts() -> tuple[tuple[str, str], ...]:
    """SPDX identifier and full text of the licences in ``TEXTS``, and of the AGPL, which is the GPL under its own name but for one section."""
    texts = {path.stem: path.read_text() for path in sorted(TEXTS.glob("*.txt"))}
    affero = re.sub(r"(?i)GNU(\s+)General", r"GNU\1Affero General", texts["GPL-3.0"])
    return (*texts.items(), ("AGPL-3.0", affero))


class Templates:
    """Groups of (licence, text) as TF-IDF vectors. Where matches overlap, those of earlier groups count, and within a group the most similar one."""

    def __init__(self, groups: tuple[tuple[tuple[str, str], ...], ...]):
        flat = [(rank, licence, WORD.findall(text.lower())) for rank, group in enumerate(groups) for licence, text in group]
        seen = Counter(w for _, _, words in flat for w in set(words))
        self.weights = {w: 1 + math.log(len(flat) / n) for w, n in seen.items()}
        self.unknown = 1 + math.log(len(flat))
        self.places = {w: i for i, w in enumerate(self.weights)}
        self.known = frozenset(self.places)
        self.squares = np.zeros((len(self.places), len(flat)))
        self.templates = []
        for i, (rank, licence, words) in enumerate(flat):
            vector = {w: (1 + math.log(n)) * self.weights[w] for w, n in Counter(words).items()}
            norm = math.sqrt(sum(x * x for x in vector.values()))
            self.templates.append((rank, licence, len(words), {w: x / norm for w, x in vector.items()}))
            for w, x in vector.items():
                self.squares[self.places[w], i] = (x / norm) ** 2

    def _windows(self, words: list[str], size: int, shares: dict[str, float], threshold: float) -> list[tuple[float, int, int]]:
        """(similarity, begin, end) of the best window in each run of windows that are similar enough."""
        size = min(size, len(words))
        counts: dict[str, int] = {}
        dot = square = 0.0
        found, last = [], -2
        for at, new in enumerate(words):
            for word, step in ((new, 1), (words[at - size], -1)) if at >= size else ((new, 1),):
                before = counts.get(word, 0)
                counts[word] = after = before + step
                weight = self.weights.get(word, self.unknown)
                old, now = (weight * (1 + math.log(n)) if n else 0.0 for n in (before, after))
                square += now * now - old * old
                dot += shares.get(word, 0.0) * (now - old)
            if at >= size - 1 and dot > 0 and (similarity := dot / math.sqrt(square)) >= threshold - 1e-9:
                match = (similarity, at + 1 - size, at + 1)
                if last == at - 1:
                    found[-1] = max(found[-1], match)
                else:
                    found.append(match)
                last = at
        return found

    def matches(self, text: str, threshold: float) -> list[tuple[str, float]]:
        """(licence, similarity) of the templates found in a text.

        A template is only searched for if the text has words that carry enough of its weight.
        """
        words = WORD.findall(text.lower())
        there = self.known.intersection(words)
        if not there:
            return []
        held = self.squares[[self.places[w] for w in there]].sum(axis=0)
        found = []
        for i in np.flatnonzero(held >= threshold**2 - 1e-9):
            rank, licence, size, shares = self.templates[i]
            found += [(rank, -similarity, begin, end, licence) for similarity, begin, end in self._windows(words, size, shares, threshold)]
        taken: list[tuple[int, int]] = []
        best: dict[str, float] = {}
        for _, similarity, begin, end, licence in sorted(found):
            if all(end <= a or b <= begin for a, b in taken):
                taken.append((begin, end))
                best[licence] = max(best.get(licence, 0.0), -similarity)
        return list(best.items())


def file_notices(files: DataFrame, notices=NOTICES, threshold: float = SIMILARITY) -> DataFrame:
    """(path, licence, similarity) of each licence whose text, header or notice stands in a file; ``files`` has path and text.

    A file is compared where it is read, so only what is found leaves its task.
    """
    templates = Templates((license_texts(), HEADERS, notices))

    def compare(text: str | None) -> list[tuple[str, float]]:
        return templates.matches(text or "", threshold)

    found = F.udf(compare, "array<struct<licence: string, similarity: double>>", useArrow=True)
    return files.select("path", F.inline(found("text"))).groupBy("path", "licence").agg(F.max("similarity").alias("similarity"))


def file_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", notices=NOTICES, threshold: float = SIMILARITY) -> DataFrame:
    """Each file's path with its sorted ``licenses``, and ``inherited_from``: the folder they come from, or null for the file's own.

    Files with no notice and no licence file above them have an empty list. Null
    texts count as empty. Rows that repeat a path are one file with several texts,
    each of which gets a row; a null path has only its own notices.
    """
    own = files.select(files[path_col].alias("path"), files[text_col].alias("text"))
    found = file_notices(own.withColumn("path", F.coalesce("path", F.lit(""))), notices, threshold)
    noted = stored(files.sparkSession, found.groupBy("path").agg(F.array_sort(F.collect_set("licence")).alias("own")), "notices")
    folder = F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1)
    licensed = noted.where(F.regexp_extract("path", r"(?s)([^/]*)$", 1).rlike(LICENSE_FILE)).select(folder.alias("above"), F.explode("own").alias("licence"))
    licensed = licensed.groupBy("above").agg(F.array_sort(F.collect_set("licence")).alias("given"))
    folders = own.select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    ancestors = folders.select("folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))).alias("above"))
    nearest = ancestors.distinct().join(licensed, "above").groupBy("folder").agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("nearest"))
    paths = own.select("path", folder.alias("folder"), F.coalesce("path", F.lit("")).alias("key"))
    joined = paths.join(noted.withColumnRenamed("path", "key"), "key", "left").join(nearest, "folder", "left")
    return joined.select(
        F.col("path").alias(path_col),
        F.coalesce("own", "nearest.given", F.array().cast("array<string>")).alias("licenses"),
        F.when(F.col("own").isNull(), F.col("nearest.above")).alias("inherited_from"),
    )
