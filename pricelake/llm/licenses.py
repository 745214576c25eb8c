"""Finds license notices in texts by diagonal voting.

Every rolling word k-gram of a text is joined to the places where it stands in a set of
notice templates. A copy of a template puts all its matches on one diagonal (position in the
text less position in the template); inserted or missing words move the rest to a neighbouring
one. Votes are counted per diagonal, neighbouring diagonals are merged, and a merged span
counts when it covers enough of its template, or enough words of it: part of a long notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.text import gram, word_positions, words

# Phrases that name a license by themselves, with their labels.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
# One-line notices and opening sentences of well-known licenses, with their labels.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
]
# Whole notices as they stand at the head of source files, without names and years.
WHOLE_NOTICES = [
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
        ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    ),
    (
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version. This program is distributed in the hope that it will be useful, but
        WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
        PURPOSE. See the GNU General Public License for more details. You should have received a copy of the GNU
        General Public License along with this program. If not, see <https://www.gnu.org/licenses/>.""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright
        holder nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
        CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
        COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
        CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
        USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
        CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
        OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    ),
    (
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
]
PHRASE_GRAM, NOTICE_GRAM = 2, 4


def template_grams(spark: SparkSession, phrases=PHRASES, notices=(*NOTICES, *WHOLE_NOTICES)) -> DataFrame:
    """Each template's k-grams with their offsets: pairs of words for phrases, runs of four
    for notices, whose single pairs are too common to vote."""
    rows = [(i, label, text, i < len(phrases)) for i, (label, text) in enumerate([*phrases, *notices])]
    listed = spark.createDataFrame(rows, "template int, label string, text string, phrase boolean").select(
        "template", "label", "phrase", words(F.col("text")).alias("t")
    )
    parts = []
    for k, phrase in ((PHRASE_GRAM, True), (NOTICE_GRAM, False)):
        at = listed.where(F.col("phrase") == phrase).select(
            "*", F.explode(F.sequence(F.lit(0), F.size("t") - k)).alias("offset")
        )
        parts.append(
            at.select(
                gram(F.col("t"), F.col("offset"), k).alias("gram"),
                F.slice("t", F.col("offset") + 1, k).alias("gram_words"),
                "template", "label", "phrase", "offset", F.size("t").alias("length"),
            )
        )
    return parts[0].unionByName(parts[1])


def license_mentions(
    docs: DataFrame,
    phrases=PHRASES,
    notices=(*NOTICES, *WHOLE_NOTICES),
    slack: int = 3,
    min_cover: float = 0.8,
    min_words: int = 24,
) -> DataFrame:
    """Per document the licenses it names.

    Columns: ``doc_id``, ``n_words``, ``places`` (word positions where a phrase stands),
    ``phrase_labels``, ``labels`` (those of phrases and of notices), ``spans`` (label, first
    and last word and covered share of each notice found) and ``score`` (largest covered
    share, 1 for a phrase, 0 for none). ``slack`` is how far apart diagonals of one copy may
    lie; a span must cover the share ``min_cover`` of its notice or ``min_words`` words of it. Documents are told
    apart by id and text: a row that repeats both is reported once; a null text has no words.
    """
    spark = docs.sparkSession
    key = ["doc_id", "text_key"]
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    at = word_positions(keyed, *key)
    grams = F.array(*[gram(F.col("words"), F.col("pos"), k) for k in (PHRASE_GRAM, NOTICE_GRAM)])
    # The templates are a fixed short list, so they are always small enough to broadcast.
    hit = F.slice("words", F.coalesce("pos", F.lit(0)) + 1, F.size("gram_words")) == F.col("gram_words")
    votes = (
        at.select(*key, "words", "n_words", "pos", F.explode(grams).alias("gram"))
        .join(F.broadcast(template_grams(spark, phrases, notices)), "gram", "left")
        .withColumn("hit", F.coalesce(hit, F.lit(False)))
        .where(F.col("hit") | F.coalesce(F.col("pos") == 0, F.lit(True)))
        .withColumn("template", F.when(F.col("hit"), F.col("template")))
        .groupBy(*key, "template", F.when(F.col("hit"), F.col("pos") - F.col("offset")).alias("diagonal"))
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.any_value("label").alias("label"),
            F.any_value("phrase").alias("phrase"),
            F.any_value("length").alias("length"),
            F.min("pos").alias("first"),
            F.max(F.col("pos") + F.size("gram_words") - 1).alias("last"),
            F.collect_set("offset").alias("offsets"),
        )
    )
    by_diagonal = Window.partitionBy(*key, "template").orderBy("diagonal")
    starts = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > slack, F.lit(True))
    # Phrases must stand word for word, so each diagonal is a place of its own.
    starts = (F.coalesce("phrase", F.lit(True)) | starts).cast("int")
    offsets = F.array_distinct(F.flatten(F.collect_list("offsets")))
    k = F.when(F.col("phrase"), PHRASE_GRAM).otherwise(NOTICE_GRAM)
    cover = F.size(
        F.array_distinct(F.flatten(F.transform("offsets", lambda o: F.sequence(o, o + F.col("k") - 1))))
    ) / F.col("length")
    spans = (
        votes.withColumn("new", starts)
        .withColumn("span", F.sum("new").over(by_diagonal))
        .groupBy(*key, "template", "span")
        .agg(
            F.max("n_words").alias("n_words"), F.any_value("label").alias("label"),
            F.any_value("phrase").alias("phrase"), F.any_value("length").alias("length"),
            F.min("first").cast("long").alias("first"), F.max("last").cast("long").alias("last"),
            offsets.alias("offsets"),
        )
        .withColumn("k", k)
        .withColumn("cover", F.when(F.col("template").isNotNull(), cover))
    )
    place = F.when(F.col("phrase") & (F.col("cover") == 1), F.col("first"))
    enough = (F.col("cover") >= min_cover) | (F.col("cover") * F.col("length") >= min_words - 0.5)
    notice = F.when(~F.col("phrase") & enough, F.struct("label", "first", "last", "cover"))
    phrase_label = F.when(place.isNotNull(), F.col("label"))
    return (
        spans.groupBy(*key)
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.collect_list(place)).alias("places"),
            F.array_sort(F.collect_set(phrase_label)).alias("phrase_labels"),
            F.array_sort(F.collect_list(notice)).alias("spans"),
            F.coalesce(F.max(F.when(place.isNotNull() | notice.isNotNull(), F.col("cover"))), F.lit(0.0)).alias("score"),
        )
        .select(
            "doc_id", "n_words", "places", "phrase_labels",
            F.array_sort(F.array_union("phrase_labels", F.col("spans.label"))).alias("labels"),
            "spans", "score",
        )
    )
