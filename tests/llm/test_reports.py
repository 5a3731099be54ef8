"""The reports over a folder of tables: columns, types, folds and digests against plain Python."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import reports

GARDEN, WEATHER = "the garden and its old trees were quiet".split(), "der wind und die wolken waren nicht still".split()


def _texts():
    """Made-up documents; the credential and the licence lines are invented for the test."""
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(GARDEN if n % 2 else WEATHER, int(rng.integers(5, 80)))) for n in range(60)]
    texts += [None, "", " \t", "password = hunter2hunter2", "All Rights Reserved. CC-BY and the GNU General Public License", texts[3], texts[3]]
    return [*texts, "scum and idiots everywhere", "<|endoftext|>", "word " * 5_000]


TEXTS = _texts()
LANGS, SOURCES = ["de", "en"], ["web", "books", None, "news"]
HASHES = [zlib.crc32(str(n).encode()) for n in range(len(TEXTS))]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(n, text, LANGS[n % 2] if n % 5 else None, SOURCES[n % 4], 3) for n, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1, int(n % 3 == 0)) for n in range(0, len(TEXTS), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    vectors = np.random.default_rng(1).standard_normal((90, 8))
    spark.createDataFrame([(n, v.tolist(), 1) for n, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def _rows(df, types):
    assert ", ".join(f"{name} {kind}" for name, kind in df.dtypes) == types
    return {row[0]: row for row in df.collect()}


def test_toxicity_learns_nothing_from_held_out_labels(spark, tables, tmp_path):
    got = _rows(reports.toxicity_scores(spark, tables), "doc_id bigint, held_out boolean, score double, predicted int")
    assert got.keys() == set(range(len(TEXTS)))
    assert all(row.held_out == (HASHES[n] % 5 == 0) and row.predicted == (row.score >= 0.5) for n, row in got.items())
    spark.read.parquet(f"{tables}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    changed = spark.read.parquet(f"{tables}/labels.parquet").withColumn("toxic", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    changed.write.parquet(f"{tmp_path}/labels.parquet")
    again = {row.doc_id: row for row in reports.toxicity_scores(spark, str(tmp_path)).collect()}
    assert again == got


def test_languages_are_learned_from_three_folds(spark, tables):
    got = _rows(reports.document_languages(spark, tables), "doc_id bigint, held_out boolean, lang_pred string, score double")
    assert all(row.held_out == (HASHES[n] % 4 == 2) for n, row in got.items())
    assert [got[n].lang_pred for n in range(60)] == [LANGS[n % 2] for n in range(60)]
    assert {got[n].lang_pred for n in (60, 61, 62)} == {"und"}


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_shares_all_words_by_weight(spark, tables):
    got = _rows(reports.source_mix(spark, tables), "doc_id bigint, size bigint, source_size bigint, target double, taken bigint")
    sizes = Counter()
    for n, text in enumerate(TEXTS):
        sizes[SOURCES[n % 4]] += len(_words(text))
    weights, targets, left = dict(zip(["books", "news", "web", None], (5, 2, 1, 5), strict=True)), {}, sum(sizes.values())
    while True:  # share out, settle what exceeds its limit, and share the rest again
        shares = {s: left * weights[s] / sum(weights[o] for o in sizes if o not in targets) for s in sizes if s not in targets}
        over = [s for s, share in shares.items() if share > 3 * sizes[s]]
        if not over:
            break
        targets |= {s: 3 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
    targets |= shares
    taken = Counter()
    for n, row in got.items():
        source = SOURCES[n % 4]
        assert (row["size"], row.source_size) == (len(_words(TEXTS[n])), sizes[source]) and row.target == pytest.approx(targets[source])
        assert row.taken <= 3 * row["size"] and (not row["size"] or row.taken % row["size"] == 0)
        taken[source] += row.taken
    assert all(abs(taken[s] - targets[s]) <= max(len(_words(t)) for n, t in enumerate(TEXTS) if SOURCES[n % 4] == s) / 2 for s in sizes)


def test_packed_pieces_hold_the_tokens_of_each_document(spark, tables):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = reports.packed_pieces(spark, tables)
    assert [name for name, _ in packed.dtypes] == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    lines, pieces = defaultdict(list), defaultdict(list)
    for row in packed.collect():
        lines[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append(row)
    for spans in lines.values():
        ends = np.cumsum([length for _, length in sorted(spans)])
        assert [offset for offset, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 2048
    for n, text in enumerate(TEXTS):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for row in sorted(pieces[n], key=lambda r: r.piece):
            assert row.start == at and row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            at += row.length
        assert at == len(ids) and (len(ids) > 2048 or len(pieces[n]) == 1)


def test_copies_and_shingle_groups(spark, tables):
    copies = _rows(reports.exact_copies(spark, tables), "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string")
    groups = _rows(reports.shingle_groups(spark, tables), "doc_id bigint, n_shingles bigint, component_id bigint")
    for n, text in enumerate(TEXTS):
        same = [m for m, other in enumerate(TEXTS) if (other or "") == (text or "")]
        assert tuple(copies[n])[1:] == (max(same), len(same), n == max(same), hashlib.sha256((text or "").encode()).hexdigest())
        words = _words((text or "").lower())
        assert groups[n].n_shingles == len({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else ())
    assert groups[65].component_id == groups[66].component_id == 3


def test_secret_digests(spark, tables):
    got = _rows(reports.secret_spans(spark, tables), "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
    assert (got[63].n_assign, got[63].n_access, got[63].n_hex, got[63].spans) == (1, 0, 0, "assign:0:25")
    assert got[63].base_sha256 == hashlib.sha256(b"assign:0:25").hexdigest() and got[60].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_shards_have_slots_without_gaps(spark, tables):
    got = _rows(reports.document_shards(spark, tables), "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int")
    slots = defaultdict(list)
    for n, row in got.items():
        data = (TEXTS[n] or "").encode()
        assert (row["size"], row.text_crc32, row.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert row.grown_shard in (row.shard, 8)
        slots[row.shard].append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_licence_columns(spark, tables):
    got = _rows(reports.license_notices(spark, tables), "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double")
    phrases = [("cc", "by"), ("general", "public", "license"), ("all", "rights", "reserved")]
    for n, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [i for i in range(len(words)) for p in phrases if tuple(words[i : i + len(p)]) == p]
        assert tuple(got[n])[1:5] == (len(words), len(places), min(places, default=None), max(places, default=None))
    assert got[64].base_labels == "cc-by,gpl,reserved" and 0 < got[64].score <= 1 and got[0].score == 0


def test_neighbours_tokens_and_whitened_vectors(spark, tables):
    found = reports.embedding_neighbours(spark, tables)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    assert Counter(row.query_id for row in found.collect()) == dict.fromkeys(range(0, 90, 20), 20)
    counts = _rows(reports.document_token_counts(spark, tables), "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
    assert [n for n, row in counts.items() if row.over_limit] == [len(TEXTS) - 1]
    white = reports.whitened_embeddings(spark, tables)
    assert white.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
    grid = np.floor(256 * np.random.default_rng(1).standard_normal((90, 8)).astype(np.float32).astype(float)).astype(int)
    deviations = ((90 * grid - grid.sum(axis=0)) ** 2).sum(axis=1)
    rows = white.collect()
    assert len(rows) == 360 and {row.component for row in rows} == {1, 2, 3, 4}
    assert all(row.n == 90 and row.deviation == deviations[row.vec_id] and row.identity_error < 1e-12 for row in rows)
