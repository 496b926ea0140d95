"""License mentions and notices, found by voting on diagonals.

Every pair of neighbouring words in a text is hashed and joined to the places
where license templates have the same pair. Matches of one copy of a template
agree in the difference of both places, its diagonal. Votes are counted per
diagonal, and diagonals a few words apart are merged, since a copy may have
gained or lost words. A span counts once enough different places of its
template are found there in the template's order.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Phrases that count only in full, by label.
PHRASES = {
    "apache": "apache license",
    "gpl": "general public license",
    "mit": "mit license",
}
# Opening sentences of common notices, by label; copies may differ somewhat.
NOTICES = {
    "apache-notice": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by-notice": "this work is licensed under a creative commons attribution 4 0 international license",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
}
# Whole license texts, by label. Labels that agree up to the hyphen are one license.
TEXTS = {
    "isc-text": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
        The software is provided "as is" and the author disclaims all warranties with regard to this software including
        all implied warranties of merchantability and fitness. In no event shall the author be liable for any special,
        direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits,
        whether in an action of contract, negligence or other tortious action, arising out of or in connection with the
        use or performance of this software.""",
    "mit-text": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.
        The software is provided "as is", without warranty of any kind, express or implied, including but not limited to
        the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the
        authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
        contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings
        in the software.""",
}
# Words are runs of ASCII letters and digits and of anything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words that a copy of a notice may gain or lose between neighbouring matches.
DRIFT = 3
# Share of a notice's word pairs that its copy must have.
CONFIRMED = 0.6


def _pairs(words: F.Column) -> F.Column:
    """Hashes of neighbouring words; the last word's entry matches nothing."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, F.lit(" "), b))


def _words(text: F.Column) -> F.Column:
    """Words with A-Z in lower case; other letters stay as they are."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


# Template places that a text repeats in order: each must lie beyond all before it.
_IN_ORDER = """aggregate(
    array_sort(flatten(near)), named_struct('last', -1, 'n', 0, 'first_word', cast(null as int), 'last_word', cast(null as int)),
    (found, x) -> if(x.template_word > found.last,
        named_struct('last', x.template_word, 'n', found.n + 1, 'first_word', coalesce(found.first_word, x.word), 'last_word', x.word),
        found))"""


def template_places(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(pair, label, template_word, pairs, whole): where each word pair stands.
    Pairs that a notice has twice, or shares with other licenses, say little and
    are left out."""
    rows = [(label, text, whole) for part, whole in ((phrases, True), (notices, False)) for label, text in part.items()]
    templates = spark.createDataFrame(rows, "label string, template string, whole boolean")
    places = templates.withColumn("words", _words(F.col("template"))).select(
        "label", "whole", F.posexplode(_pairs(F.col("words"))).alias("template_word", "pair"), (F.size("words") - 1).alias("last")
    ).where("template_word < last")
    license_name = F.substring_index("label", "-", 1)
    same_pair = Window.partitionBy("pair", "whole")
    shared = F.min(license_name).over(same_pair) != F.max(license_name).over(same_pair)
    seen = F.count(F.lit(1)).over(Window.partitionBy("pair", "whole", "label"))
    telling = places.withColumns({"seen": seen, "shared": shared}).where("whole or (seen = 1 and not shared)")
    pairs = F.count(F.lit(1)).over(Window.partitionBy("label"))
    return telling.select("pair", "label", "template_word", pairs.cast("int").alias("pairs"), "whole")


def license_spans(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES | TEXTS) -> DataFrame:
    """One row per document row: doc_id, n_words, and spans, an array of (label,
    first_word, last_word, share, whole) with words counted from 0.

    Phrases must stand word for word, and each place is a span. Notices may
    differ, and share says how many of their telling word pairs were found,
    each counted once and in order. Null and empty texts have no words and no
    spans. Repeated rows are reported one by one.
    """
    places = template_places(documents.sparkSession, phrases, notices)
    words = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words(F.col("text")).alias("words"))
    # The entry before the first word keeps documents without any match.
    entries = words.select(
        "row", "doc_id", F.size("words").cast("long").alias("n_words"),
        F.posexplode(F.concat(F.array(F.lit(None).cast("long")), _pairs(F.col("words")))).alias("place", "pair"),
    )
    # The templates are a fixed list given by the caller.
    votes = (
        entries.join(F.broadcast(places), "pair", "left").where("place = 0 or label is not null")
        .withColumn("word", F.col("place") - 1)
        .groupBy("row", "doc_id", "n_words", "label", "whole", "pairs", (F.col("word") - F.col("template_word")).alias("diagonal"))
        # A template has each place once, so a diagonal holds no more places than its template.
        .agg(F.count(F.lit(1)).alias("votes"), F.collect_list(F.struct("word", "template_word")).alias("places"))
        .where("label is null or not whole or votes = pairs")
    )
    # All places on diagonals this close lie within one template's length of the text.
    along = Window.partitionBy("row", "label").orderBy("diagonal")
    near = F.when(F.col("whole"), F.array("places")).otherwise(F.collect_list("places").over(along.rangeBetween(-DRIFT, DRIFT)))
    confirmed = (
        votes.withColumn("near", near)
        .withColumn("found", F.expr(_IN_ORDER))
        .withColumn("share", F.col("found.n") / F.col("pairs"))
        .where(f"label is null or share >= {CONFIRMED}")
    )
    apart = F.col("whole") | (F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT)
    spans = (
        confirmed.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("row", "doc_id", "n_words", "label", "whole", "span")
        .agg(
            F.min("found.first_word").alias("first_word"), (F.max("found.last_word") + 1).alias("last_word"),
            F.max("share").alias("share"),
        )
    )
    span = F.struct("label", "first_word", "last_word", "share", "whole")
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.array_sort(F.collect_list(F.when(F.col("label").isNotNull(), span))).alias("spans")
    ).drop("row")


def license_report(documents: DataFrame) -> DataFrame:
    """Per document: how often, where first and where last a license is named,
    under which labels, and how sure that is (the best span's share)."""
    spans = license_spans(documents)
    starts = F.expr("transform(filter(spans, s -> s.whole), s -> cast(s.first_word as bigint))")
    listed = "array_join(array_sort(array_distinct(transform({}, s -> s.label))), ',')"
    return spans.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.expr(listed.format("filter(spans, s -> s.whole)")).alias("base_labels"), F.expr(listed.format("spans")).alias("labels"),
        F.coalesce(F.array_max(F.expr("transform(spans, s -> double(s.share))")), F.lit(0.0)).alias("score"),
    )
