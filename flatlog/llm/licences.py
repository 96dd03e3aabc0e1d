"""Licence notices in documents, told by a trained paragraph classifier.

A logistic regression over word sequences tells the licence families of each
paragraph from unknown ones; its odds are calibrated on paragraphs that it has
not seen.  A prediction counts only if the paragraph also names the licence and
has most word pairs of one of the family's notices.  Everything runs as
DataFrame operations.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.sources.logs import read_table

#: Notices by licence family, in lower case and without punctuation; each is at most ``STEP`` words long.
NOTICES = {
    "agpl": ("licensed under the gnu affero general public license version 3", "licensed under the agpl",
             "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    "apache": ("licensed under the apache license version 2.0", "released under the apache license",
               "you may not use this file except in compliance with the apache license"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",
            "released under the bsd license", "licensed under the 3-clause bsd license"),
    "cc-by": ("licensed under cc by 4.0", "cc by 4.0",
              "this work is licensed under a creative commons attribution 4.0 international license"),
    "cc-by-nc": ("licensed under cc by-nc 4.0", "cc by-nc 4.0",
                 "this work is licensed under a creative commons attribution-noncommercial 4.0 international license"),
    "cc-by-sa": ("licensed under cc by-sa 4.0", "cc by-sa 4.0",
                 "this work is licensed under a creative commons attribution-sharealike 4.0 international license"),
    "gpl": ("this work is licensed under the gnu general public license version 3", "licensed under the gpl",
            "you can redistribute it and or modify it under the terms of the gnu general public license"),
    "lgpl": ("licensed under the gnu lesser general public license", "licensed under the lgpl",
             "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    "mit": ("released under the mit license", "licensed under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    "mpl": ("subject to the terms of the mozilla public license version 2.0", "licensed under the mozilla public license"),
    "proprietary": ("all rights reserved", "this document is confidential and proprietary"),
    "public-domain": ("released into the public domain", "dedicated to the public domain under cc0"),
}
#: What a paragraph must say, one of these, to name a family's licence.
NAMES = {
    "agpl": ("gnu affero", "agpl"),
    "apache": ("apache license",),
    "bsd": ("bsd license", "source and binary forms"),
    "cc-by": ("cc by", "creative commons attribution"),
    "cc-by-nc": ("cc by-nc", "creative commons attribution-noncommercial"),
    "cc-by-sa": ("cc by-sa", "creative commons attribution-sharealike"),
    "gpl": ("gnu general public license", "gpl"),
    "lgpl": ("gnu lesser", "lgpl"),
    "mit": ("mit license", "permission is hereby granted free of charge"),
    "mpl": ("mozilla public license",),
    "proprietary": ("all rights reserved", "confidential and proprietary"),
    "public-domain": ("public domain",),
}
#: Text that uses the same words for other things, and notices of licences that are not listed.
OTHER_TEXT = (
    "she got her driving license last year", "the license fee was raised", "an apache helicopter landed", "a professor at mit said",
    "human rights are universal", "the copyright debate goes on", "a public library", "the general public was invited", "creative people like it",
    "a table was reserved for all of us", "permission to land", "under the bridge", "the gnu is an antelope", "a source of binary stars",
    "the domain of the function", "he was granted asylum", "free of charge for children", "released from prison", "version 3 of the story",
    "this work is licensed under the eclipse public license version 2.0", "licensed under the artistic license", "released under the isc license",
    "licensed under the european union public licence", "available under the terms of the boost software license",
)
#: Words of a paragraph looked at together, and from one such window to the next.
WINDOW, STEP = 64, 32
#: Least calibrated probability of a family, and least share of a notice's word pairs in the paragraph.
SURE, CONFIRMED = 0.5, 0.75
UNKNOWN = "unknown"


def words(text: Column) -> Column:
    """Lower-cased words; versions such as 2.0 and names such as by-nc stay whole."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def _pairs(words: Column) -> Column:
    """Neighbouring words."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))


def _examples(contexts: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Each notice and other text between the words of each context, by family."""
    known = [(family, notice) for family, notices in NOTICES.items() for notice in notices] + [(UNKNOWN, text) for text in OTHER_TEXT]
    return [(family, f"{before} {text} {after}") for family, text in known for before, after in contexts]


def _odds(chances: Column, place: int, unknown: int) -> Column:
    """Logarithm of how much likelier a family is than the unknown class, whatever other families the paragraph has."""
    return F.log(chances[place] + 1e-12) - F.log(chances[unknown] + 1e-12)


def train_classifier(spark: SparkSession) -> tuple[PipelineModel, float, float]:
    """The classifier, and the slope and offset that turn its log odds into calibrated ones.

    It learns from notices between other texts.  The odds are calibrated on the
    same notices between texts that it has not seen them with.
    """
    seen = [("", "")] + [(OTHER_TEXT[k], OTHER_TEXT[-6 - k]) for k in range(0, 12, 3)]
    unseen = [(OTHER_TEXT[k], OTHER_TEXT[-7 - k]) for k in range(1, 12, 3)]
    frame = lambda rows: (spark.createDataFrame(rows, "family string, text string").withColumn("words", words(F.col("text")))
                          .select("family", F.concat("words", _pairs(F.col("words"))).alias("sequences")))
    model = Pipeline(stages=[
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        CountVectorizer(inputCol="sequences", outputCol="features", binary=True),
        LogisticRegression(regParam=1e-3, maxIter=60, family="multinomial"),
    ]).fit(frame(_examples(seen)))
    names = model.stages[0].labels
    unknown = names.index(UNKNOWN)
    chances = vector_to_array("probability")
    odds = F.explode(F.array(*[F.struct(_odds(chances, k, unknown).alias("odds"), (F.col("family") == name).cast("double").alias("label"))
                               for k, name in enumerate(names) if k != unknown]))
    told = PipelineModel(model.stages[1:]).transform(frame(_examples(unseen))).select("family", odds.alias("told")).select("told.*")
    fitted = LogisticRegression(regParam=1e-3).fit(told.select("label", array_to_vector(F.array("odds")).alias("features")))
    return model, float(fitted.coefficients[0]), float(fitted.intercept)


def paragraph_windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (from 0) and ``words`` of overlapping windows; an empty line ends a paragraph."""
    paragraphs = docs.select("doc_id", F.posexplode(F.split("text", r"\n[ \t\r]*\n")).alias("paragraph", "text")).select("doc_id", "paragraph", words(F.col("text")).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (WINDOW - STEP), F.lit(1)), F.lit(STEP))
    return (paragraphs.filter(F.size("all") > 0).select("doc_id", "paragraph", F.explode(F.transform(starts, lambda k: F.slice("all", k, WINDOW))).alias("words")))


def find_notices(docs: DataFrame) -> DataFrame:
    """Licence notices, one per paragraph and family: ``doc_id``, ``paragraph``, ``family``, ``probability`` and ``likeness`` to the closest notice."""
    model, slope, offset = train_classifier(docs.sparkSession)
    names = model.stages[0].labels
    unknown = names.index(UNKNOWN)
    windows = paragraph_windows(docs).withColumn("pairs", _pairs(F.col("words"))).withColumn("sequences", F.concat("words", "pairs"))
    chances = PipelineModel(model.stages[1:]).transform(windows).select("doc_id", "paragraph", "words", "pairs", vector_to_array("probability").alias("chances"))
    least = (math.log(SURE / (1 - SURE)) - offset) / slope
    likely = F.filter(F.array(*[F.struct(F.lit(name).alias("family"), _odds(F.col("chances"), k, unknown).alias("odds"))
                                for k, name in enumerate(names) if k != unknown]), lambda f: f["odds"] >= least)
    found = chances.select("doc_id", "paragraph", "words", "pairs", F.explode(likely).alias("f")).select("doc_id", "paragraph", "words", "pairs", "f.*")

    def likeness(family: str) -> Column:
        said = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
        named = reduce(lambda a, b: a | b, [said.contains(f" {name} ") for name in NAMES[family]])
        pairs = [[f"{a} {b}" for a, b in zip(n.split(), n.split()[1:])] for n in NOTICES[family]]
        return F.when(named, F.array_max(F.array(*[F.size(F.array_intersect("pairs", F.array(*map(F.lit, p)))) / len(set(p)) for p in pairs])))

    closest = F.coalesce(*[F.when(F.col("family") == family, likeness(family)) for family in NOTICES])
    chance = 1 / (1 + F.exp(-(F.col("odds") * slope + offset)))
    return (found.select("doc_id", "paragraph", "family", chance.alias("probability"), closest.alias("likeness")).filter(F.col("likeness") >= CONFIRMED)
            .groupBy("doc_id", "paragraph", "family").agg(F.max("probability").alias("probability"), F.max("likeness").alias("likeness")))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Per document: its licence ``families`` in alphabetical order, and ``n_notices``, one per paragraph and family.

    Documents without a notice, null and empty texts have none.  Rows that
    repeat a ``doc_id`` count as one document.
    """
    found = find_notices(docs).select("doc_id", "family")
    return (docs.select("doc_id", F.lit(None).cast("string").alias("family")).union(found).groupBy("doc_id")
            .agg(F.array_sort(F.collect_set("family")).alias("families"), F.count("family").alias("n_notices")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that ``documents`` name."""
    return scan_licences(read_table(spark, folder, "documents"))
