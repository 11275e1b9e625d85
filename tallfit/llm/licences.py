"""Licence notices in text, line by line and sentence by sentence.

A multinomial logistic regression over words and word pairs tells licence families apart, with one
more class for everything else. It is trained on the notices below and on half of all ordinary
passages; the least confidence it needs is set on the other half, which it hasn't seen. A
prediction stands only if the passage holds most words of one of the family's notices.

Passages are single lines, and sentences, which may run over several lines.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallfit.session import new_output_dir

OTHER = "unknown"

NOTICE_WEIGHT = 20.0

# Usual short notices of each family, the sentences of its standard text that tell it from other
# families, and ordinary sentences that use the same words.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "The Software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.",
        "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other dealings in the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 license.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an as is basis, without warranties or conditions of any kind, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GPL license.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "GNU General Public License Version 3, 29 June 2007",
        "GNU General Public License Version 2, June 1991",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License.",
        "Released under the LGPL license.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "See the GNU Lesser General Public License for more details.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "BSD": [
        "Released under the BSD license.",
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted; the copyright notice must be retained",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "This software is provided by the copyright holders and contributors as is and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed.",
        "In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the MPL 2.0 license.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0",
    ],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public-domain": [
        "This work is in the public domain.",
        "Dedicated to the public domain under CC0 1.0 license.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved.", "All rights reserved. No part may be reproduced without written permission; copyright notice"],
    OTHER: [
        "You need a driving licence to rent a car.",
        "The city renewed the licence of the restaurant last year.",
        "She asked for permission to leave the room early.",
        "The copyright of the song was disputed for years.",
        "Software licenses are a large part of our costs.",
        "The new version of the public library opens in general at nine.",
        "His fishing license had expired under the old rules.",
    ],
}


def words(text: Column) -> Column:
    # All but letters, digits and full stops: Java matches these ranges far faster than [^a-z0-9.].
    return F.filter(F.split(F.lower(text), r"[\x00-\x2D/:-`{-\x{10FFFF}]+|\.(?=\s|$)"), lambda w: w != "")


def _grams(text: Column) -> Column:
    """Words and pairs of neighbouring words."""
    # As the element of an array, the words are made once for all their uses.
    pairs = lambda one: F.zip_with(F.slice(one, 1, F.greatest(F.size(one) - 1, F.lit(0))), F.slice(one, 2, F.size(one)), lambda a, b: F.concat_ws(" ", a, b))
    return F.transform(F.array(words(text)), lambda one: F.concat(one, pairs(one)))[0]


def notices(spark: SparkSession) -> DataFrame:
    """``(family, notice, class)`` of the notices above; ``class`` numbers the families."""
    rows = [F.struct(F.lit(f).alias("family"), F.lit(n).alias("notice"), F.lit(float(k)).alias("class")) for k, (f, all_) in enumerate(NOTICES.items()) for n in all_]
    return spark.range(1).select(F.inline(F.array(*rows)))


def telling_words(spark: SparkSession, least_match: float) -> list[str]:
    """Words of which every passage has one that holds the share ``least_match`` of a notice's words.

    Such a passage lacks at most n - least_match * n of the notice's n words, so it has one of any
    larger choice of them. The choice prefers long words, and leaves the commonest ones for last.
    """
    common = set(StopWordsRemover.loadDefaultStopWords("english"))
    chosen = set()
    for row in notices(spark).where(F.col("family") != OTHER).select(F.array_distinct(words(F.col("notice"))).alias("w")).collect():
        may_lack = sum(k / len(row["w"]) >= least_match for k in range(len(row["w"])))
        chosen |= set(sorted(row["w"], key=lambda w: (w in common, -len(w), w))[: may_lack + 1])
    return sorted(chosen)


def passages(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, paragraph, last, text)``: the lines and the sentences of each text.

    ``paragraph`` and ``last`` are the lines, counted from 0, on which the passage begins and ends. A sentence ends at a full
    stop, question or exclamation mark before anything but a small letter or digit, and at a line
    without letters and digits, such as an empty comment line.
    """
    lines = F.split("text", r"\n")
    # Line feeds separate passages from now on: two end a sentence, and one stands on each side of a line's number.
    numbered = F.transform(lines, lambda x, i: F.when(~x.rlike(r"[\p{L}\p{N}]"), "\n").otherwise(
        F.concat(F.lit("\n"), i, F.lit("\n"), F.regexp_replace(x, F.lit(r"(?<=[.!?][\"')]?)\s+(?![\s\p{Ll}\p{N}])"), F.concat(F.lit("\n\n"), i, F.lit("\n"))))
    ))
    # A sentence may also end with its line; comment marks before the next one don't matter.
    ended = F.regexp_replace(F.array_join(numbered, ""), r"([.!?][\"')]?)\s*\n([0-9]+)\n[^\p{L}\p{N}\n]*+(?![\p{Ll}\p{N}])", "$1\n\n$2\n")
    sentences = F.filter(F.transform(F.split(ended, r"\n\n+"), lambda s: F.ltrim(s, F.lit("\n"))), lambda s: s != "")
    found = F.concat(
        F.transform(lines, lambda x, i: F.struct(i.alias("paragraph"), i.alias("last"), x.alias("text"))),
        F.transform(sentences, lambda s: F.struct(
            F.substring_index(s, "\n", 1).cast("int").alias("paragraph"),
            (F.substring_index(s, "\n", 1).cast("int") + F.regexp_count(s, F.lit(r"\n[0-9]+\n"))).alias("last"),
            F.regexp_replace(F.concat(F.lit("\n"), s), r"\n[0-9]+\n", " ").alias("text"),
        )),
    )
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").select("row", "doc_id", F.inline(found))
    return rows.where(F.trim("text") != "")


def fit(known: DataFrame, ordinary: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier and the least confidence of a prediction, from all passages of ``ordinary``.

    ``known`` are the notices; their words and word pairs are the features. A hash of its text makes each
    ordinary passage either an example of the unknown class or one of those that calibrate the confidence,
    so that about one in a thousand would pass. However many examples there are, together they weigh
    no more than ten notices.
    """
    spark, other = known.sparkSession, float(list(NOTICES).index(OTHER))
    samples = known.select(_grams(F.col("notice")).alias("grams"), "class", F.lit(NOTICE_WEIGHT).alias("weight"))
    vocabulary = samples.select(F.explode("grams").alias("gram")).distinct().orderBy("gram").collect()
    table = CountVectorizerModel.from_vocabulary([row["gram"] for row in vocabulary], inputCol="grams", outputCol="features")
    table.setBinary(True).setMinTF(1.0)
    # Written once, so no pass of the training reads the texts again.
    path = new_output_dir(spark, "ordinary-passages")
    part = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2)).alias("part")
    made = table.transform(ordinary.select(_grams(F.col("text")).alias("grams"), part)).select("features", "part")
    made.write.parquet(f"{path}/features")
    ordinary = spark.read.schema(made.schema).parquet(f"{path}/features")
    examples = ordinary.where("part = 0")
    weight = min(0.1, 10 * NOTICE_WEIGHT / max(examples.count(), 1))
    model = LogisticRegression(labelCol="class", weightCol="weight", regParam=1e-3, maxIter=30)
    fitted = model.fit(table.transform(samples).select("features", "class", "weight").union(examples.select("features", F.lit(other), F.lit(weight))))
    unseen = fitted.transform(ordinary.where("part = 1")).select((1 - vector_to_array("probability")[int(other)]).alias("p"))
    worst = unseen.agg(F.percentile_approx("p", 0.999, 100_000)).first()[0]
    return PipelineModel([table, fitted]), max(0.5, worst or 0.0)


def licence_notices(docs: DataFrame, least_match: float = 0.75) -> DataFrame:
    """``(doc_id, paragraph, family, confidence, match)`` of every licence notice in ``docs`` (``doc_id``, ``text``).

    ``paragraph`` is the line, counted from 0, on which the notice or a sentence of it begins; a line
    gives one row per family. ``match`` is the largest share of a notice's words that the passage
    holds, ``least_match`` or more. Passages of the unknown class, and null or empty texts, give no
    rows; repeated notices and rows give one each.
    """
    spark = docs.sparkSession
    telling = telling_words(spark, least_match)
    # Ordinary lines have no telling word, so no piece of a notice is taken for one.
    lines = docs.select(F.explode(F.split("text", r"\n")).alias("text")).where(F.trim("text") != "")
    fitted, least = fit(notices(spark), lines.where(~_has_any(F.col("text"), telling)))
    # Written first: otherwise the optimiser may classify passages before it looks for telling words.
    path = new_output_dir(spark, "licence-passages")
    some = passages(docs.where(_has_any(F.col("text"), telling))).where(_has_any(F.col("text"), telling))
    held = some.withColumn("held", F.array_distinct(words(F.col("text"))))
    templates = F.array(*[F.array(*[F.array_distinct(words(F.lit(n))) for n in all_]) for f, all_ in NOTICES.items() if f != OTHER])
    matches = F.transform(templates, lambda own: F.array_max(F.transform(own, lambda t: F.size(F.array_intersect(t, F.col("held"))) / F.size(t))))
    likely = held.select("row", "doc_id", "paragraph", "last", "text", matches.alias("matches")).where(F.array_max("matches") >= least_match)
    likely.write.parquet(f"{path}/passages")
    candidates = spark.read.schema(likely.schema).parquet(f"{path}/passages")
    found = fitted.transform(candidates.withColumn("grams", _grams(F.col("text"))))
    place = (F.col("prediction") + 1).cast("int")
    names = F.array(*[F.lit(f) for f in NOTICES])
    # The unknown class is the last one and has no match.
    named = found.select(
        "row", "doc_id", "paragraph", "last", F.element_at(names, place).alias("family"),
        F.array_max(vector_to_array("probability")).alias("confidence"), F.get("matches", place - 1).alias("match"),
    )
    named = named.where((F.col("family") != OTHER) & (F.col("confidence") >= least) & (F.col("match") >= least_match))
    # A sentence without a full stop before it may begin too early; a line that is a notice by itself is the better place.
    onwards = Window.partitionBy("row", "family").orderBy(F.desc("paragraph"))
    next_line = F.min(F.when(F.col("paragraph") == F.col("last"), F.col("paragraph"))).over(onwards)
    named = named.withColumn("next_line", next_line).where(F.col("next_line").isNull() | (F.col("next_line") > F.col("last")) | (F.col("paragraph") == F.col("last")))
    best = F.max(F.struct("match", "confidence")).alias("best")
    return named.groupBy("row", "doc_id", "paragraph", "family").agg(best).select("doc_id", "paragraph", "family", "best.confidence", "best.match")


def _has_any(text: Column, telling: list[str]) -> Column:
    """Whether one of ``words(text)`` is in ``telling``, without splitting the text."""
    return F.lower(text).rlike(r"(?<![a-z0-9.])(?:" + "|".join(map(re.escape, telling)) + r")(?![a-z0-9]|\.(?!\s|$))")
