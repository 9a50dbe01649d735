"""Licence notices in documents, on built-in functions only.

Texts are cut into overlapping windows of eight words. Every window has one
MinHash value per band over its three-word shingles. Windows that share a band
value with a window of a notice are candidates. A window inside a notice of
eight words or more always is one; a notice of five words, the shortest, fills
half the shingles of some window and is missed by all 16 bands with a
probability of 1/65,536. Candidates are confirmed by the share of the notice's
shingles that the surrounding text holds.

A band value is the hash of one shingle, so a text without any shingle of a
notice has no candidates, and its windows need not be hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropwise.llm.native import with_values

WINDOW_WORDS = 8
STRIDE = 4
SHINGLE_WORDS = 3
MIN_NOTICE_WORDS = 5
MIN_CONTAINMENT = 0.8
BANDS = 16

# Usual short notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Boost Software License - Version 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "under the Apache 2.0 license"),
    ("CC0-1.0", "CC0 1.0 Universal (CC0 1.0)"),
    ("CC0-1.0", "Creative Commons Zero v1.0 Universal"),
]
# Names that a version follows. They are short enough that another version, or another licence of the family, falls below MIN_CONTAINMENT.
NOTICES += [
    (f"{family}-{version}.0", f"GNU {name} Public License {written}{version}")
    for family, name, versions in [("GPL", "General", "23"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]
    for version in versions
    for written in ("version ", "v")
]
NOTICES += [("LGPL-2.1", f"GNU Lesser General Public License {written}2.1") for written in ("version ", "v")]
# Names too short to stand alone, with the words that usually lead to them.
NOTICES += [
    (license_id, f"{verb} under the {name} license")
    for verb in ("licensed", "released", "distributed", "available", "published", "provided")
    for license_id, name in [("MIT", "MIT"), ("ISC", "ISC"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause")]
]


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str) -> Column:
    last = f"size({words}) - {SHINGLE_WORDS}"
    return F.expr(f"if({last} < 0, array(), transform(sequence(0, {last}), i -> xxhash64({words}[i], {words}[i + 1], {words}[i + 2])))")


def _window(at: str) -> str:
    """Shingles of the window that starts at word ``at``."""
    return f"slice(shingles, {at} + 1, {WINDOW_WORDS - SHINGLE_WORDS + 1})"


def _bands(at: str) -> str:
    return ", ".join(f"array_min(transform({_window(at)}, x -> xxhash64(x, {band})))" for band in range(BANDS))


def _starts(stride: int) -> str:
    """Starts of windows ``stride`` words apart, and of one that ends with the text."""
    last = f"greatest(size(words) - {WINDOW_WORDS}, 0)"
    return f"array_union(sequence(0, {last}, {stride}), array({last}))"


def find_license_notices(docs: DataFrame, notices: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per document and licence found in it: doc_id, license_id, containment and n_places.

    ``notices`` holds license_id and text; there may be several texts per
    licence. It is meant for some hundred short notices, since their shingles
    become constants of the plan. Notices of fewer than five words are left
    out. ``containment`` is the largest share of a notice's shingles found
    around one window, and n_places counts the windows that confirm it.

    Null, empty and very short texts hold no notice. Rows with equal doc_ids
    count as one document.
    """
    known = with_values(notices.where("license_id is not null").select("license_id", _words(F.col("text")).alias("words")), shingles=_shingles("words"))
    known = known.where(F.size("words") >= MIN_NOTICE_WORDS)
    banded = known.select("license_id", "shingles", F.size("words").alias("length"), F.explode(F.expr(_starts(1))).alias("at"))
    banded = banded.select("license_id", "shingles", "length", F.posexplode(F.expr(f"array({_bands('at')})")).alias("band", "value")).distinct()
    banded = banded.withColumnRenamed("shingles", "wanted")
    shingles = known.select(F.explode("shingles").alias("value"), F.size("words").alias("length")).distinct().collect()
    if not shingles:
        return docs.select("doc_id", F.lit("").alias("license_id"), F.lit(0.0).alias("containment"), F.lit(0).cast("long").alias("n_places")).limit(0)
    reach = max(s.length for s in shingles)
    texts = with_values(docs.select("doc_id", _words(F.col("text")).alias("words")), shingles=_shingles("words"))
    known_values = ", ".join(f"{s.value}L" for s in shingles)
    held = f"exists({{}}, x -> x IN ({known_values}))"
    texts = texts.where(held.format("shingles"))
    around = f"slice(shingles, greatest(at - {reach}, 0) + 1, {2 * reach + WINDOW_WORDS})"
    window = f"transform(filter({_starts(STRIDE)}, at -> {held.format(_window('at'))}), at -> struct(at, {around} AS near, array({_bands('at')}) AS bands))"
    places = texts.select("doc_id", F.explode(F.expr(window)).alias("place"))
    places = places.select("doc_id", "place.at", "place.near", F.posexplode("place.bands").alias("band", "value"))
    matched = places.join(banded, ["band", "value"])
    share = F.size(F.array_intersect("wanted", "near")) / F.size(F.array_distinct("wanted"))
    found = matched.select("doc_id", "license_id", "at", share.alias("containment")).where(F.col("containment") >= min_containment)
    return found.groupBy("doc_id", "license_id").agg(F.max("containment").alias("containment"), F.count_distinct("at").alias("n_places"))
