"""License notices in documents, by an exact set-similarity join.

A text block (paragraph) matches a notice template when it holds at least
``MIN_CONTAINMENT`` of the template's distinct words.  Words are ordered by how
many blocks have them, rarest first.  A matching block must then share one of
the template's first few words, which a hash join finds; the length and the
position of the shared word rule out most other pairs before the exact count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from panelspark.llm.expressions import ascii_lower, let, text_or_empty
from panelspark.sources.files import store
from panelspark.sources.tables import table_file

SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BLANK_LINE = r"\n[\x20\x09\x0D]*\n"
MIN_CONTAINMENT = 0.9

# Phrases that name a license or reserve rights wherever they occur.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Wording of common public notices, by label.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License "
                   "is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
)


def _phrase_pattern(phrase: str) -> str:
    return f"(?i)(?<!{LETTER}){f'{SEPARATOR}+'.join(phrase.split())}(?!{LETTER})"


ANY_PHRASE = "|".join(_phrase_pattern(p) for p in PHRASES)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATOR), "")


def template_words() -> list[tuple[str, list[str]]]:
    """Label and distinct words of each template."""
    clean = [(label, "".join(c if c.isalnum() else " " for c in text.lower()).split()) for label, text in TEMPLATES]
    return [(label, sorted(set(words))) for label, words in clean]


def phrase_places(docs: DataFrame) -> DataFrame:
    """Per document: word count, places of the phrases, and for each block the
    template words it has, whatever the case of their letters A-Z."""
    text = text_or_empty("text")
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for _, words in template_words() for w in words})])

    def block(words: Column) -> Column:
        return F.struct(F.size(words).alias("n"), F.array_intersect(vocabulary, words).alias("words"))

    labels = F.array_compact(F.array(*[F.when(text.rlike(_phrase_pattern(p)), label) for p, label in PHRASES.items()]))
    labelled = docs.select("doc_id", text.alias("text"), labels.alias("phrase_labels"))
    pieces, found = F.split("text", ANY_PHRASE), F.regexp_extract_all("text", F.lit(ANY_PHRASE), F.lit(0))
    places = F.when(F.size("phrase_labels") > 0, F.struct(
        F.size(found).cast("long").alias("n"), F.size(_words(F.get(pieces, 0))).cast("long").alias("first"),
        F.size(_words(F.concat(F.element_at(found, -1), F.lit(" "), F.element_at(pieces, -1)))).cast("long").alias("tail")))
    blocks = F.transform(F.split("text", BLANK_LINE), lambda b: let(_words(ascii_lower(b)), block))
    n_words = F.aggregate("_blocks", F.lit(0).cast("long"), lambda total, b: total + b["n"])
    return (labelled.select("doc_id", "phrase_labels", blocks.alias("_blocks"), places.alias("_places"))
            .select("doc_id", n_words.alias("n_words"), F.coalesce("_places.n", F.lit(0).cast("long")).alias("n_phrases"),
                    F.col("_places.first").alias("first_word"), (n_words - F.col("_places.tail")).alias("last_word"),
                    "phrase_labels", F.filter(F.transform("_blocks", lambda b: b["words"]),
                                              lambda w: F.size(w) > 0).alias("blocks")))


def containment_join(blocks: DataFrame) -> DataFrame:
    """Every (block, template) pair with enough of the template's words.

    ``blocks`` has ``doc_id`` and ``words``, the template words in the block.
    Returns ``doc_id``, ``label`` and ``containment``.
    """
    spark = blocks.sparkSession
    # One row per word of the templates, so the driver gets a bounded table.
    counts = {r["word"]: r["count"] for r in
              blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = sorted({w for _, words in template_words() for w in words}, key=lambda w: (counts.get(w, 0), w))
    rows = []
    for label, words in template_words():
        words = sorted(words, key=order.index)
        least = math.ceil(MIN_CONTAINMENT * len(words))
        rows += [(label, words, least, at, words[at]) for at in range(len(words) - least + 1)]
    prefixes = spark.createDataFrame(rows, StructType([
        StructField("label", StringType()), StructField("template", ArrayType(StringType())),
        StructField("least", IntegerType()), StructField("template_at", IntegerType()), StructField("word", StringType())]))
    shortest = min(r[2] for r in rows)
    ordered = (blocks.where(F.size("words") >= shortest)
               .select("doc_id", F.array_intersect(F.array(*[F.lit(w) for w in order]), "words").alias("words")))
    starts = ordered.select("doc_id", "words", F.posexplode(F.slice("words", 1, F.size("words") - shortest + 1))
                            .alias("block_at", "word"))
    reachable = 1 + F.least(F.size("words") - F.col("block_at"), F.size("template") - F.col("template_at")) - 1
    # The templates are constants, so their side of the join is small.
    pairs = starts.join(F.broadcast(prefixes), "word").where((F.size("words") >= F.col("least")) & (reachable >= F.col("least")))
    shared = F.size(F.array_intersect("template", "words"))
    return (pairs.withColumn("shared", shared).where(F.col("shared") >= F.col("least"))
            .select("doc_id", "label", (F.col("shared") / F.size("template")).alias("containment")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License findings per document (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_phrases`` (all places of the phrases),
    ``first_word`` and ``last_word`` (their smallest and largest starting word,
    from 0, else NULL), ``phrase_labels``, ``labels`` (templates included) and
    ``score``, the largest containment of a matching template, else 0.  A NULL
    or empty text has no words and no labels.
    """
    places = store(docs.sparkSession, phrase_places(docs), "license_blocks")
    hits = (containment_join(places.select("doc_id", F.explode("blocks").alias("words")))
            .groupBy("doc_id").agg(F.collect_set("label").alias("_found"), F.max("containment").alias("_score")))
    labels = F.array_distinct(F.concat("phrase_labels", F.coalesce("_found", F.array().cast("array<string>"))))
    return places.drop("blocks").join(hits, "doc_id", "left").select(
        "doc_id", "n_words", "n_phrases", "first_word", "last_word", F.sort_array("phrase_labels").alias("phrase_labels"),
        F.sort_array(labels).alias("labels"), F.coalesce("_score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases, notices and labels of every document."""
    found = scan_licenses(spark.read.parquet(table_file(root, "documents")).select("doc_id", "text"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")
