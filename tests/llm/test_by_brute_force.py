"""Operators against slow versions that follow their stated rules word for word."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import by_id, documents
from tripflow.llm import language_id, license_scan, mixing, neighbours, packing, sharding, toxicity


def test_each_piece_goes_where_the_squares_grow_least():
    lengths, capacity = np.random.default_rng(3).integers(1, 61, 300), 60
    bins, offsets = packing.sum_of_squares_fit(lengths, capacity)
    gaps: dict[int, int] = {}
    squares = lambda rooms: sum(count**2 for gap, count in Counter(rooms).items() if gap)
    for row in np.argsort(-lengths, kind="stable"):
        size, target = int(lengths[row]), int(bins[row])
        fitting = [name for name, gap in gaps.items() if gap >= size]
        assert (target in gaps) == bool(fitting)
        if fitting:
            sums = {name: squares([gap - size if other == name else gap for other, gap in gaps.items()]) for name in fitting}
            assert sums[target] == min(sums.values())
        assert offsets[row] == capacity - gaps.get(target, capacity)
        gaps[target] = gaps.get(target, capacity) - size


def test_code_lengths_follow_contexts_and_escapes(spark):
    known, text = ["abracadabra", "a cab and a crab"], "abba dabbaz cad"
    rows = spark.createDataFrame([(n, t, "x") for n, t in enumerate(known)], "doc_id long, text string, lang string")
    seen: dict[bytes, Counter] = defaultdict(Counter)
    for line in known:
        data = bytes(language_id.ORDER) + line.encode()
        for at in range(language_id.ORDER, len(data)):
            for order in range(language_id.ORDER + 1):
                seen[data[at - order : at]][data[at]] += 1

    def bits(context: bytes, byte: int) -> float:
        counts = seen.get(context)
        escape = 0.0
        if counts:
            total = sum(counts.values()) + len(counts)
            if byte in counts:
                return -math.log2(counts[byte] / total)
            escape = -math.log2(len(counts) / total)
        return escape + (bits(context[1:], byte) if context else 8.0)

    data = bytes(language_id.ORDER) + text.encode()
    expected = sum(bits(data[at - language_id.ORDER : at], data[at]) for at in range(language_id.ORDER, len(data)))
    assert language_id.train(rows).code_lengths(text)[0] == pytest.approx(expected)


def test_rare_languages_are_learned(spark):
    rows = [(n, "the garden and its trees", "en") for n in range(3_000)] + [(9_000 + n, "wolken und der wind", "de") for n in range(3)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), documents=100)
    assert model.languages == ("de", "en")


def test_toxicity_is_the_logistic_of_the_features_found():
    model = toxicity.ToxicityModel({"scum": 2.0, "idi*": 1.5, "gar*": -1.0}, -0.5)
    for text, found in (("Scum, SCUM!", 2.0), ("idiots in gardens", 0.5), ("idi", 0.0), (None, 0.0)):
        assert model.score(text) == pytest.approx(1 / (1 + math.exp(0.5 - found)))


def test_queue_follows_finish_times(spark):
    rng = np.random.default_rng(6)
    rows = [(n, "ab"[n % 2], int(rng.integers(0, 50))) for n in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(table, mixing.cycled_weights(table, (5.0, 1.0))).collect()
    place = {r.doc_id: r.place for r in table.select("doc_id", F.xxhash64(F.lit(0), "doc_id").alias("place")).collect()}
    sizes = {source: sum(size for _, s, size in rows if s == source) for source in "ab"}
    got = {(r.doc_id, r["copy"]): r for r in mixed}
    for source in "ab":
        sent, target = 0, next(r.target for r in mixed if r.source == source)
        late = []
        for copy in range(3):
            for doc_id, _, size in sorted((r for r in rows if r[1] == source), key=lambda r: place[r[0]]):
                sent += size
                row = got[doc_id, copy]
                assert row.finish == pytest.approx(sent / target) and row.source_size == sizes[source]
                if sent <= target:
                    assert row.taken == (size > 0)
                else:
                    late.append(row.taken)
        assert sum(late) <= 1


def test_documents_go_to_the_smallest_draw(spark):
    tree = [sharding.Shard(0, "x", "r", 1.0), sharding.Shard(1, "x", "s", 2.0), sharding.Shard(2, "y", "r", 5.0)]
    ids = spark.range(2_000)
    draws = ids.select("id", sharding.shard_of(F.col("id"), tree).alias("shard"), *(sharding._draw(F.col("id"), s)["draw"].alias(f"d{s.number}") for s in tree)).collect()
    assert all(row.shard == min(range(3), key=lambda n: row[f"d{n}"]) for row in draws)
    shares = Counter(row.shard for row in draws)
    assert [shares[n] / 2_000 for n in range(3)] == pytest.approx([1 / 8, 2 / 8, 5 / 8], abs=0.04)


NOTICES = [
    "Licensed under the Apache License, Version 2.0; see apache.org/licenses/license-2.0", "SPDX-License-Identifier: MIT", "gpl-3.0+ or LGPL v2.1",
    "the commit is permitted under the MIT license\n// and the BSD\n// license", "cc-by-nc-sa 4.0, CC BY-ND, creativecommons.org/licenses/by/4.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy", "dedicated to the public domain", "no notice, limited by nd and sa",
    "GNU Affero General Public License v3 and the GNU General Public License", "released under the terms of MIT", "Creative Commons Attribution-ShareAlike",
]


def test_keywords_and_hints_hide_no_rule(spark):
    """All rules on all texts, without a prefilter, and suppression by the stated order."""
    got = by_id(license_scan.scan_licenses(documents(spark, NOTICES)))
    for n, text in enumerate(NOTICES):
        found = [(m.start(), m.end(), rule.priority, rule.label) for rule in license_scan.license_rules() for m in re.finditer(rule.pattern, text.lower(), re.A)]
        inside = lambda x, y: y[0] <= x[0] and x[1] <= y[1]

        def suppressed(x, found=found):
            for y in found:
                if y is x or y[0] >= x[1] or x[0] >= y[1]:
                    continue
                if y[:2] == x[:2] or not (inside(x, y) or inside(y, x)):
                    if y[2] < x[2]:
                        return True
                elif inside(x, y):
                    return True
            return False

        assert [(d.start, d.end, d.priority, d.label) for d in got[n].detections] == sorted(x for x in found if not suppressed(x))


def test_likely_cells_have_the_greatest_heights():
    vectors = np.random.default_rng(2).standard_normal((20, 16))
    widths = [16, 4]
    first, second = (neighbours.heights(vectors, 3, part, width) * np.sqrt(np.log(2 * width)) for part, width in enumerate(widths))
    every = (first[:, :, None] + second[:, None, :]).reshape(20, -1)
    cells = neighbours.likely_cells(vectors, 3, widths, 12)
    assert np.array_equal(np.sort(cells), np.sort(np.argsort(-every, axis=1)[:, :12]))
    own = neighbours.own_cells(vectors, 3, widths)
    assert np.array_equal(own[:, 0], first.argmax(axis=1) * 8 + second.argmax(axis=1))


def test_cells_multiply_with_the_table():
    cells = [math.prod(2 * w for w in neighbours.cell_widths(count, 64)) for count in (2_000, 50_000, 10**6, 10**9)]
    assert all(0.3 < n * neighbours.CELL_ROWS / count < 3 for n, count in zip(cells, (2_000, 50_000, 10**6, 10**9), strict=True))


@pytest.mark.parametrize("count", [900, 2_500])
def test_recall_on_both_sides_of_the_exact_search(spark, count):
    vectors = np.random.default_rng(count).standard_normal((count, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0).toPandas()
    products = vectors[::20] @ vectors.T
    products[np.arange(len(products)), np.arange(0, count, 20)] = -np.inf
    best = np.argsort(-products, axis=1)[:, :20]
    hits = sum(len(set(best[query // 20]) & set(rows.vec_id)) for query, rows in found.groupby("query_id"))
    assert hits / best.size >= (1 if count < neighbours.WHOLE_ROWS else 0.9)
