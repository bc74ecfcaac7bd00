"""Corpus operators against plain Python versions, on odd documents."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagepulse.llm import boilerplate, grading, mixing, packing, pieces, quality_rules, simhash
from pagepulse.llm.chunk_table import ChunkTable
from pagepulse.session import SHUFFLE_CLEANUP_CONF, removing_shuffles
from tests.llm.odd_documents import PROSE, documents, odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture()
def docs(spark):
    return documents(spark, odd_rows())


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_text(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def test_quality_statistics(docs):
    expected = []
    for doc_id, text, *_ in odd_rows():
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if seen[window] > 1:
                covered.update(range(i, i + 8))
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        expected.append((doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed))
    got = quality_rules.judge_documents(docs).drop("kept", "nearest_lang", "char_distance", "word_distance")
    assert by_text(got.collect()) == by_text(expected)


def test_noise_is_far_from_every_language(spark):
    prose = [(i, f"{PROSE} while {i} birds sing in the trees near the old mill " * 3, "en", "a") for i in range(40)]
    shouting = " ".join(f"{w.upper()}!!{i}$$" for i, w in enumerate((PROSE + " ").split() * 5))
    rows = [(i, " ".join(f"{w}{'' if j % 9 else j}" for j, w in enumerate(t.split())), l, s) for i, t, l, s in prose]
    out = quality_rules.judge_documents(documents(spark, [*rows, (99, shouting, "en", "a")])).collect()
    verdicts = {r.doc_id: (r.base_failed, r.kept) for r in out}
    assert verdicts.pop(99) == (False, False)
    assert set(verdicts.values()) == {(False, True)}


def test_every_language_has_a_reference(spark):
    # Made-up languages, one alphabet each; the last has no Latin letters.
    rng, rows = np.random.default_rng(2), []
    for k in range(70):
        letters = [chr((0x61 if k < 69 else 0x430) + i) for i in range(20)]
        words = ["".join(letters[(k * 7 + i * j) % 20] for j in range(1, 5)) for i in range(12)]
        rows += [(10 * k + i, " ".join(words[n] for n in rng.integers(0, 12, 80)), f"l{k}", "a") for i in range(3)]
    out = quality_rules.judge_documents(documents(spark, rows)).collect()
    assert {r.doc_id: r.nearest_lang for r in out}[690] == "l69"
    assert all(r.kept for r in out if r.doc_id >= 690)


def test_pieces_are_those_of_the_library(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = []
    for doc_id, text, *_ in odd_rows():
        ids = library.encode(text or "")
        expected.append((doc_id, ids, library.decode(ids)))
    assert by_text(pieces.encode_documents(docs, model).collect()) == by_text(expected)
    assert pieces.PieceEncoder(model).by_word


def test_fingerprints_and_groups(docs):
    def fingerprint(text):
        words = WORD.findall(lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    rows = [(r[0], fingerprint(r[1])) for r in odd_rows()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows):
            if (a ^ b).bit_count() <= 4:
                group = [group[i] if g == group[j] else g for g in group]
    first = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = [(doc_id, f"{bits:016x}", first[g]) for (doc_id, bits), g in zip(rows, group)]
    assert by_text(simhash.near_duplicates(docs).collect()) == by_text(expected)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    named = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in named if i is not None) == sorted({c for c in first.values() if c is not None})


def test_large_buckets_split_and_lose_no_link(spark):
    rng = np.random.default_rng(1)
    centre = np.uint64(0x123456789ABCDEF0)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 3), dtype="u8")
    bits = np.unique(np.concatenate([centre ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2], rng.integers(0, 2**63, 200, dtype="u8")]))
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4
    label = np.arange(len(bits))
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            break
        label = new
    frame = spark.createDataFrame([(int(b),) for b in bits.view("i8")], "bits bigint")
    links = simhash.fingerprint_links(frame, 4, block=50).collect()
    own, position = list(range(len(bits))), {int(b): i for i, b in enumerate(bits.view("i8"))}

    def root(i):
        while own[i] != i:
            i = own[i]
        return i

    for a, b in links:
        assert near[position[a], position[b]]
        own[root(position[a])] = root(position[b])
    assert len({root(i) for i in range(len(bits))}) == len(set(label.tolist()))


def test_packing_keeps_every_token(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for doc_id, text, *_ in odd_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        at, end, piece = 0, len(ids) % 1024 or 1024, 0
        while at < len(ids):
            expected.append((doc_id, piece, at, end - at, zlib.crc32(np.array(ids[at:end], "<u4").tobytes())))
            at, end, piece = end, end + 1024, piece + 1
    packed = packing.pack_documents(docs).collect()
    assert by_text(r[:5] for r in packed) == by_text(expected)
    sequences = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024
    assert len(sequences) <= -(-sum(sequences.values()) // 1024) + 1


def test_local_search_empties_bins():
    # Best fit leaves these in four bins, though three can hold them.
    lengths = [4, 4, 5, 5, 6, 6]
    bins = packing.empty_bins([[0, 1], [2, 3], [4], [5]], lengths, 10)
    assert sorted(i for b in bins for i in b) == list(range(6))
    assert len(bins) == 3 and all(sum(lengths[i] for i in b) <= 10 for b in bins)


def raising_exchange(bins: list[list[int]], capacity: int) -> bool:
    """Whether moving or exchanging up to three lengths between two bins that are not full raises the squared fills."""
    hands = lambda b: [(), *combinations(b, 1), *combinations(b, 2)]
    underfull = [b for b in bins if sum(b) < capacity]
    for one, two in combinations(underfull, 2):
        for given, back in product(hands(one), hands(two)):
            if len(given) + len(back) < 4:
                moved = sum(back) - sum(given)
                left, right = sum(one) + moved, sum(two) - moved
                if max(left, right) <= capacity and left**2 + right**2 > sum(one) ** 2 + sum(two) ** 2:
                    return True
    return False


def test_local_search_ends_only_at_an_optimum():
    rng = np.random.default_rng(4)
    saved = 0
    for low, high in [(1, 100), (20, 45), (25, 40), (30, 36), (34, 100)] * 6:
        lengths = rng.integers(low, high, 60).tolist()
        start = packing.best_fit(lengths, 100)
        bins = packing.empty_bins(start, lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(60))
        filled = [[lengths[i] for i in b] for b in bins]
        assert max(map(sum, filled)) <= 100
        assert len(bins) == -(-sum(lengths) // 100) or not raising_exchange(filled, 100)
        saved += len(start) - len(bins)
    assert saved > 0


def test_word_table_is_bounded_by_bytes():
    table = ChunkTable(lambda chunks: [list(c.encode()) for c in chunks], limit=100_000)
    # Made-up texts without spaces: each is one chunk.
    for i in range(50):
        text = chr(0x4E00 + i) * 5_000
        assert table.join([[text, "a"], []]) == [np.frombuffer((text + "a").encode(), "u1").astype("<u4").tobytes(), b""]
        assert table.size <= 100_000


def test_shared_lines_keep_one_copy(docs):
    out = boilerplate.remove_shared_lines(docs, min_sites=10)
    assert out.columns == [*docs.columns, "lines_removed"]
    rows = {r.doc_id: r for r in out.collect()}
    assert out.count() == len(odd_rows())
    assert rows[20].lines_removed == 0 and rows[20].text.count("notice") == 2
    assert (rows[25].text, rows[25].lines_removed) == ("own text 5", 2)
    assert rows[3].text is None and rows[5].text == " \n\t\x0b "
    assert boilerplate.remove_shared_lines(docs, min_sites=13).agg({"lines_removed": "sum"}).first()[0] == 0


def test_language_model_events_and_gain(spark, docs):
    out = mixing.score_documents(docs).collect()
    fold = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2
    tokens = [(i, [*WORD.findall(lower(t)), None]) for i, t, *_ in odd_rows()]
    counts = Counter(w for i, own in tokens if not fold(i) for w in own)
    total = sum(counts.values())
    base = lambda own: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
    expected = [(i, fold(i), len(own), sum(w in counts for w in own), total, round(base(own), 4)) for i, own in tokens]
    assert by_text((*r[:5], round(r.base_score, 4)) for r in out) == by_text(expected)
    assert all(math.isfinite(r.score) and r.score < 0 for r in out)
    # Made-up texts in which each word tells the next: context must help on unseen ones.
    rng = np.random.default_rng(0)
    chain = []
    for i in range(200):
        start = int(rng.integers(40))
        chain.append((i, " ".join(f"w{(start + 7 * k) % 40}" for k in range(120)), "en", "a"))
    unseen = [r for r in mixing.score_documents(documents(spark, chain)).collect() if r.held_out]
    assert unseen and all(r.score > r.base_score / 2 for r in unseen)


def plain_mixture(texts: dict[int, list[str]], training: set[int], first: int = mixing.FIRST_BLOCK) -> dict[int, float]:
    """Log10 probabilities by the mixture, one bit after the other; training must hold every word."""
    counts = Counter(w for i in training for w in texts[i])
    words = sorted(counts, key=lambda w: (-counts[w], w))
    tree = mixing.WordTree.build([w.encode() for w in words], [len(training), 0, *(counts[w] for w in words)])
    number = {w: i + 2 for i, w in enumerate(words)}
    followers = defaultdict(Counter)
    events = {}
    for i, own in texts.items():
        last = before = mixing.END
        events[i] = []
        for word in [*map(number.get, own), mixing.END]:
            events[i].append((word, (last,), (last, before)))
            last, before = word, last
        for word, *contexts in events[i] if i in training else []:
            for context in contexts:
                followers[context][int(tree.places[word])] += 1
    scores = {}
    for i, own in events.items():
        weights, total, at = mixing.first_weights().astype("f8"), 0.0, 0
        size = first
        while at < len(own):
            errors, bits = np.zeros_like(weights), Counter()
            for word, *contexts in own[at : at + size]:
                low, high = int(tree.places[word]), int(tree.places[word]) + 1
                for step in range(tree.starts[word], tree.starts[word + 1]):
                    chance = float(tree.chance[step])
                    guesses, gate = [math.log(chance / (1 - chance))], 0
                    for context in contexts:
                        came = sum(n for p, n in followers[context].items() if low <= p < high)
                        seen = sum(n for p, n in followers[context].items() if tree.low[step] <= p < tree.high[step])
                        guesses.append(math.log((came + 4 * chance) / (seen - came + 4 * (1 - chance))))
                        gate = 4 * gate + sum(seen > least for least in (0, 4, 32))
                    missed = 1 / (1 + math.exp(weights[gate] @ guesses))
                    total += math.log10(1 - missed)
                    errors[gate] += missed * np.array(guesses)
                    bits[gate] += 1
                    low, high = int(tree.low[step]), int(tree.high[step])
            for gate, n in bits.items():
                weights[gate] += 0.02 / math.sqrt(n) * errors[gate]
            at += size
            size = min(at, mixing.BLOCK)
        scores[i] = total
    return scores


def test_scores_are_those_of_a_plain_mixture(spark):
    # Made-up texts of different lengths over few words.
    rng = np.random.default_rng(8)
    texts = {i: [f"w{n}" for n in np.cumsum(rng.integers(1, 4, 7 * i % 300)) % 25] for i in range(70)}
    frame = documents(spark, [(i, " ".join(t), "en", "a") for i, t in texts.items()])
    training = {i for i in texts if zlib.crc32(str(i).encode()) % 7 != 2}
    got = {r.doc_id: r.score for r in mixing.score_documents(frame).collect()}
    assert got == pytest.approx(plain_mixture(texts, training), rel=1e-4)
    # A document of 50 words adapts its weights.
    short = next(i for i, t in texts.items() if 40 < len(t) < 60)
    fixed = plain_mixture(texts, training, first=1_000)
    assert abs(fixed[short] - got[short]) > 1e-3


def test_chunks_are_told_only_what_others_add():
    tree = mixing.WordTree.build([b"a", b"b", b"c"], [4, 0, 9, 5, 3])
    context = np.uint64(7 << mixing.PLACE_BITS)
    keys = np.sort(context | tree.places[2:5])
    seen = np.array([3, 1, 2], "u4")
    # One number for a context that no other chunk has, however many words follow it.
    assert [t.tolist() for t in mixing.others_counts([keys], seen, 1, tree)] == [[0]]
    told = mixing.others_counts([keys, keys[:1]], np.append(seen, 5), 1, tree)
    assert [int(t[0]) for t in told] == [5, 6]


def test_many_documents_share_a_chunk(spark):
    # Made-up texts of 3 million characters: the counts of a context are asked for once, not once per million.
    text = " ".join(f"w{i % 90}" for i in range(30_000))
    frame = documents(spark, [(i, text, "en", "a") for i in range(26)]).coalesce(1)
    frame = frame.select("doc_id", "text", F.lit(False).alias("held_out"), F.monotonically_increasing_id().alias("row"))
    words = [f"w{i}".encode() for i in range(90)]
    shared = spark.sparkContext.broadcast(mixing.WordTree.build(words, [26, 0, *[9_000] * 90]))
    [chunk] = mixing.gather_chunks(frame, shared).collect()
    assert sum(chunk.length) == 26 * 30_001 and len(chunk.ids) < 2 * sum(chunk.length)


def test_shuffle_files_go_when_a_step_ends(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with pytest.raises(ValueError), removing_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
        raise ValueError
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == before


def test_context_tells_words_outside_the_tree_apart(spark, monkeypatch):
    monkeypatch.setattr(mixing, "COMMON_WORDS", 4)
    # Made-up texts in which each word tells the next.
    chain = [(i, " ".join(f"w{(i + 7 * k) % 40}" for k in range(120)), "en", "a") for i in range(200)]
    unseen = [r for r in mixing.score_documents(documents(spark, chain)).collect() if r.held_out]
    assert unseen and all(r.score > r.base_score / 2 for r in unseen)


def test_grades_of_unseen_documents(spark, docs):
    # Made-up ratings: "vile" marks harmful texts, "||" poor ones.
    rng = np.random.default_rng(3)
    rows, labels = [], []
    for i in range(1_000):
        words = [f"w{n}" for n in rng.integers(0, 300, 60)]
        kind = i % 3
        words[5] = ("vile", "||", "fine")[kind]
        rows.append((i, " ".join(words), "en", "a"))
        labels.append((i, int(kind != 1), int(kind == 0)))
    frame = documents(spark, rows)
    rated = spark.createDataFrame([*labels[:900], (None, 1, 0), (5, None, None), (0, 1, 0)], "doc_id bigint, quality int, toxic int")
    model = grading.fit_grades(frame, rated)
    assert (np.diff(model.thresholds) > 0).all()
    graded = {r.doc_id: r for r in grading.grade_documents(frame, model, 0.5).collect()}
    assert np.mean([graded[i].kept == (i % 3 == 2) for i in range(900, 1_000)]) > 0.95
    mean = [np.mean([graded[i].expected_grade for i in range(900, 1_000) if i % 3 == k]) for k in range(3)]
    assert mean[0] < mean[1] < mean[2]
    assert grading.keep_good_documents(frame, rated).columns == frame.columns
    assert grading.grade_documents(docs, None).where("kept").count() == len(odd_rows())


def test_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        encoded = pieces.encode_documents(none, f.read())
    for out in (
        quality_rules.judge_documents(none), encoded, boilerplate.remove_shared_lines(none), simhash.near_duplicates(none),
        packing.pack_documents(none), mixing.score_documents(none), grading.keep_good_documents(none, labels),
    ):
        assert out.count() == 0
