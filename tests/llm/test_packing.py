"""Packing: every token once, full windows, proportions, and the stored ids."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm.idplanes import PlaneFormat, from_planes, read_ids, to_planes, write_ids
from starloom.llm.packing import given, pack, pieces, plan_windows
from starloom.session import scratch_path

ROWS = [(i, None if i == 4 else f"text number {i} " * (i * 7 % 50), None if i % 9 == 0 else f"s{i % 3 * (i % 4)}", "x")
        for i in range(300)] + [(5, "twice", "s0", "x"), (5, "twice", "s0", "x"), (None, "no id", "s9", "x")]
SCHEMA = "doc_id long, text string, source string, ids string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("weights", [None, {"s0": 5.0, "s1": 1.0}])
def test_every_token_lies_in_one_piece(spark, weights):
    path = tokenizer("word_bpe_49k.json")
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    got = pack(docs, path, 2, size=64, weights=weights).collect()
    encode = Tokenizer.from_file(path).encode
    want = sorted(tuple(encode(t or "", add_special_tokens=False).ids + [2]) for _, t, _, _ in ROWS)
    windows, texts = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
        texts[r["doc_id"], r["doc_tokens"]].append((r["start"], ids))
    for k, own in windows.items():
        assert [o for o, _ in sorted(own)] == np.cumsum([0] + [n for _, n in sorted(own)])[:-1].tolist()
        assert sum(n for _, n in own) == 64 or k == max(windows)
    assert sorted(windows) == list(range(len(windows)))
    joined = []
    for (name, count), parts in texts.items():
        parts.sort()
        if sum(len(ids) for _, ids in parts) == 2 * count:  # the repeated row, whose pieces can't be told apart
            twice = tuple(encode("twice", add_special_tokens=False).ids + [2])
            assert sorted(i for _, ids in parts for i in ids) == sorted(2 * twice)
            joined += [twice, twice]
            continue
        joined.append(tuple(i for _, ids in parts for i in ids))
        assert len(joined[-1]) == count
    assert sorted(joined) == want


def test_windows_hold_the_target_proportions():
    tokens = {0: 700_000, 1: 200_000, 2: 100_003}
    plan = plan_windows(tokens, dict(tokens), 4096)
    phase = plan.phases[0]
    assert phase.windows > 240
    for q, (a, b, _) in phase.bounds.items():
        share = np.diff(given(np.arange(phase.windows + 1), a, b, 4096))
        assert abs(share - 4096 * tokens[q] / sum(tokens.values())).max() < 2


@pytest.mark.parametrize("weight", [None, 2.0, 40.0])
def test_small_sources_keep_their_proportions(spark, weight):
    rows = [(s * 8 + i, "one two three four five " * 5, f"s{s}") for s in range(200) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    got = pack(docs, tokenizer("word_bpe_49k.json"), 2, size=256, weights=weight and {"s5": weight}).collect()
    windows = max(r["sequence_id"] for r in got) + 1
    assert sum(r["length"] for r in got) > 256 * (windows - 1) > 100 * 256
    early = Counter()
    for r in got:
        early[r["doc_id"] // 8] += r["length"] * (r["sequence_id"] < windows / 2) / r["doc_tokens"]
    # Half of the eight documents of each source, but for one, lie in the first half.
    assert all(3 <= early[s] <= 5 for s in range(200) if s != 5 or not weight)
    # A raised source gives its tokens so many times faster, all but less than its
    # part of one window.
    times = weight or 1.0
    late = sum(r["length"] for r in got if r["doc_id"] // 8 == 5 and r["sequence_id"] > windows / times + 4)
    assert late <= 256 * times / (199 + times)


def test_packing_nothing(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert pack(docs, tokenizer("word_bpe_49k.json"), 2).count() == 0


@pytest.mark.parametrize("by_bit", [False, True])
@pytest.mark.parametrize("dtype", ["<u2", "<u4"])
def test_planes_round_trip(by_bit, dtype):
    like = PlaneFormat(by_bit=by_bit, block=100)
    for n in (0, 1, 100, 1234):
        ids = np.random.default_rng(n).integers(0, 50_000, n).astype(dtype)
        data, sizes = to_planes(ids, like)
        assert from_planes(data, sizes, n, ids.itemsize, like).tolist() == ids.tolist()


@pytest.mark.parametrize("like", [PlaneFormat(), PlaneFormat(by_bit=True, block=64, chunk=500)])
def test_stored_ids_read_back(spark, like):
    path, folder = tokenizer("byte_bpe_50k.json"), scratch_path(spark, "ids")
    write_ids(spark.createDataFrame(ROWS, SCHEMA).repartition(4), folder, path, like=like)
    got = sorted((r["start"], r["doc_id"], r["n_tokens"], zlib.crc32(r["ids"])) for r in read_ids(spark, folder, like).collect())
    encode, want, start = Tokenizer.from_file(path).encode, [], 0
    for k, t, _, _ in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array(encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        want.append((start, k, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want


def test_storing_nothing(spark):
    folder = scratch_path(spark, "ids")
    write_ids(spark.createDataFrame([], SCHEMA), folder, tokenizer("byte_bpe_50k.json"))
    assert read_ids(spark, folder).count() == 0


def test_documents_far_into_a_queue_get_all_their_pieces():
    far = 20 * 10**12
    for tokens in ({0: far + 10_000}, {0: far + 10_000, 1: far // 3}):
        plan = plan_windows(tokens, {q: float(n) for q, n in tokens.items()}, 4096)
        rows = pieces(plan, 0, np.int64(far), np.int64(10_000))
        assert rows[:, 1].sum() == 10_000 and (rows[:, 1] > 0).all()
        assert (rows[:, 0] == np.cumsum(rows[:, 1]) - rows[:, 1]).all()
        assert (rows[:, 2:] >= 0).all() and (rows[:, 3] + rows[:, 1] <= 4096).all()
