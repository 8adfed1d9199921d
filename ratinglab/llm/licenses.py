"""Find license notices in documents.

Texts and notices are sets of five-word shingles.  Long notices are retrieved
by MinHash: a text is read in windows that overlap by half, so that a stretch
of half a window always lies within one.  Each window keeps its smallest
shingle hashes as single-value bands; a shared value retrieves the notice.  The
number of bands follows from the least similarity that a window with 80 % of
half a window's notice can have.

Short notices would need so many bands that nothing is saved.  Each is looked
up by as many of its shingles as a match can lack, and one more.  Notices of one
to four words have one shingle, the whole notice, which is sought among the
document's runs of that many words.

Exact containment of the notice's shingles then decides in every case.

Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.storage import materialize

SHINGLE = 5
CONTAINMENT = 0.8
MISS = 1e-3
WINDOW = 64
# Shingles from which on a notice is found by its bands.
LONG = WINDOW // 2

# Common notices as their licences word them.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT (permission)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
    "of the Software, and to permit persons to whom the Software is furnished to do so",
    "MIT (disclaimer)": "The software is provided \"as is\", without warranty of any kind, express or implied, including "
    "but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no "
    "event shall the authors or copyright holders be liable for any claim, damages or other liability",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 (notice)": "Unless required by applicable law or agreed to in writing, software distributed under the "
    "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
    "implied. See the License for the specific language governing permissions and limitations under the License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL (notice)": "under the terms of the GNU General Public License as published by the Free Software Foundation",
    "LGPL": "This work is licensed under the GNU Lesser General Public License",
    "LGPL (notice)": "under the terms of the GNU Lesser General Public License",
    "AGPL": "This work is licensed under the GNU Affero General Public License",
    "AGPL (notice)": "under the terms of the GNU Affero General Public License",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
    "MPL-2.0 (notice)": "subject to the terms of the Mozilla Public License, v. 2.0.",
    "EPL-2.0": "Licensed under the Eclipse Public License, version 2.0.",
    "EPL-2.0 (notice)": "made available under the terms of the Eclipse Public License",
    "ISC": "Released under the ISC License.",
    "ISC (permission)": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
    "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "Zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
    "to alter it and redistribute it freely",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0.",
    "CC0-1.0": "Licensed under CC0 1.0.",
    "CC-BY-4.0 (notice)": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0 (notice)": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-NC-4.0 (notice)": "Creative Commons Attribution-NonCommercial 4.0 International License",
    "All rights reserved": "All rights reserved.",
    "All rights reserved (de)": "Alle Rechte vorbehalten.",
    "All rights reserved (fr)": "Tous droits réservés.",
    "All rights reserved (es)": "Todos los derechos reservados.",
}


def notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(NOTICES.items()), "license string, text string")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed only once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words in order; words are runs of letters and digits in any case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def runs(words: Column, length: int = SHINGLE) -> Column:
    """Hashes of the runs of ``length`` words in order."""
    return F.when(
        F.size(words) >= length,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - length), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)])
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def notice_shingles(text: Column) -> Column:
    """Distinct shingles of a notice; one of fewer than five words is a shingle as a whole."""

    def own(words: Column) -> Column:
        found = runs(words)
        for length in range(1, SHINGLE):
            found = F.when(F.size(words) == length, runs(words, length)).otherwise(found)
        return F.array_distinct(found)

    return _once(word_hashes(text), own)


def bands_needed(notice: int, window: int) -> int:
    """Smallest hashes to keep so that at most ``MISS`` of the windows that hold a notice share none with it."""
    similarity = CONTAINMENT * notice / (window + (1 - CONTAINMENT) * notice)
    return min(window, math.ceil(math.log(MISS) / math.log(1 - similarity)))


def window_bands(hashes: Column, keep: int) -> Column:
    """The ``keep`` smallest hashes of every window, with all bits flipped to tell them from plain lookups."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(WINDOW // 2))
    minima = F.flatten(F.transform(starts, lambda i: F.slice(F.sort_array(F.slice(hashes, i, WINDOW)), 1, keep)))
    return F.transform(F.array_distinct(minima), lambda h: F.bitwise_not(h))


def find_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and notice that it holds: id, ``license``, ``containment`` (0.8 to 1).

    ``templates`` has ``license`` and ``text``.  Notices without words match
    nothing, nor do null and empty texts.  Rows that share an id
    count as one document with the best containment.
    """
    known = materialize(
        templates.select(
            "license", notice_shingles(F.col("text")).alias("wanted"), F.size(word_hashes(F.col("text"))).alias("n_words")
        ).filter(F.size("wanted") > 0)
    )
    short = sorted(r["n_words"] for r in known.filter(F.col("n_words") < SHINGLE).select("n_words").distinct().collect())
    size = F.size("wanted")
    any_long = not known.filter(size >= LONG).isEmpty()
    # A match lacks at most this many shingles of its notice, so it has one of any choice of one more.
    lacking = F.floor((1 - CONTAINMENT) * size + F.lit(1e-9)).cast("int")
    keys = F.when(size >= LONG, F.transform("wanted", lambda h: F.bitwise_not(h))).otherwise(
        F.slice(F.sort_array("wanted"), F.lit(1), lacking + 1)
    )
    sought = known.select("license", F.explode(keys).alias("band"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")

    def sought_in(words: Column) -> Column:
        def of_runs(found: Column) -> Column:
            return F.concat(found, window_bands(found, bands_needed(LONG, WINDOW))) if any_long else found

        return F.concat(_once(runs(words), of_runs), *[runs(words, n) for n in short])

    bands = texts.select("id", F.explode(_once(word_hashes(F.col("text")), sought_in)).alias("band"))
    candidates = materialize(bands.join(sought, "band").select("id", "license").distinct())
    held = texts.join(candidates, "id").join(known, "license")
    present = _once(word_hashes(F.col("text")), lambda words: F.concat(*[runs(words, n) for n in (SHINGLE, *short)]))
    share = F.size(F.array_intersect("wanted", present)) / F.size("wanted")
    return (
        held.select("id", "license", share.alias("containment"))
        .filter(F.col("containment") >= CONTAINMENT)
        .groupBy(F.col("id").alias(id_col), "license")
        .agg(F.max("containment").alias("containment"))
    )
