"""Near copies, repeated passages and repeated strings against brute force on built rows."""

import hashlib
import random

import numpy as np

from sensorlake.llm.chunk_dedup import chunk_cuts, remove_repeated_chunks
from sensorlake.llm.components import connected_components
from sensorlake.llm.lattice_dedup import near_duplicate_vectors
from sensorlake.llm.minhash_dedup import near_duplicates
from sensorlake.llm.repeated_substrings import longest_previous_factors, remove_repeated_substrings, suffix_order

# Clashing names: operators must not trip over columns called like their own.
DOCS = "doc_id long, text string, id string, digest string, family string, row string"


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


def docs_frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z", "w") for i, t in rows], DOCS)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (2, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(2, 41)} | {k: 100 for k in range(101, 140)}


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_near_duplicates_match_pairwise_comparison(spark):
    rng = random.Random(5)
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "one two"), (904, "ONE  two"), (905, "one two three")]
    for family in range(12):
        base = words(rng, rng.choice([8, 60, 400]))
        for copy in range(6):
            changed = [w if rng.random() > 0.02 * copy else "changed" for w in base]
            rows.append((family * 10 + copy, " ".join(changed)))
    rows.append((906, " ".join(words(rng, 30_000))))
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for _ in range(len(rows)):
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    # Tiny tasks, so that families are spread over several of them.
    for per_task in (2_000_000, 300):
        found = near_duplicates(docs_frame(spark, rows + [rows[-2], (None, "one two")]), shingles_per_task=per_task).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
        assert len(found) == len(sets)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(docs_frame(spark, [])).collect() == []


def test_vectors_match_pairwise_cosines(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    rows = [(k, (centres[k % 6] + rng.normal(size=16) * 0.035 * (k % 5)).tolist(), k % 2) for k in range(120)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [None] + [1.0] * 15, 1), (203, [float("nan")] * 16, 1), (204, rows[0][1], None), (205, rows[0][1], 0), (206, [1.0, 2.0], 0)]
    usable = [r for r in rows if r[0] < 200 or r[0] in (205, 206)]
    n, root = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    for _ in range(5):
        n = dict.fromkeys(n, 0)
        for i, v, a in usable:
            for j, w, b in usable:
                if i != j and a == b and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                    n[i] += 1
                    root[i] = root[j] = min(root[i], root[j])
    frame = spark.createDataFrame([(*r, "x") for r in rows + [rows[3]]], "vec_id long, embedding array<double>, label int, first string")
    for per_task in (4096, 7):
        found = near_duplicate_vectors(frame, vectors_per_task=per_task).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (n[i], root[i]) for i in n}
    assert near_duplicate_vectors(frame.limit(0)).collect() == []


def test_repeated_substrings_match_brute_force(spark):
    rng = random.Random(9)
    passage = " ".join(words(rng, 80))
    rows = [(1, "é" * 150), (2, None), (3, ""), (4, "short"), (5, "ab" * 300), (6, passage), (7, passage[:-1])]
    rows += [(k, " ".join(words(rng, 20)) + passage[k : 330 + k] + " ".join(words(rng, 9))) for k in range(10, 40)]
    data = {i: (t or "").encode() for i, t in rows}
    seen = {}
    for text in data.values():
        for k in range(len(text) - 199):
            seen[text[k : k + 200]] = seen.get(text[k : k + 200], 0) + 1
    # Also with groups so small that the passages around one anchor are split.
    for at_once in (2000, 3):
        found = {r.doc_id: r for r in remove_repeated_substrings(docs_frame(spark, rows), contexts_at_once=at_once).collect()}
        for i, text in data.items():
            gone = {k + j for k in range(len(text) - 199) if seen[text[k : k + 200]] > 1 for j in range(200)}
            kept = bytes(b for k, b in enumerate(text) if k not in gone)
            assert hashlib.sha256(found[i].kept).digest() == hashlib.sha256(kept).digest(), i
            assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(text), len(gone), sum(k - 1 not in gone for k in gone))
    assert remove_repeated_substrings(docs_frame(spark, [])).collect() == []


def test_longest_previous_factors_match_brute_force():
    rng = random.Random(4)
    shared = lambda a, b: next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    for n in (0, 1, 2, 3, 17, 64, 200):
        data = np.array([rng.choice(b"ab") for _ in range(n + 12)], np.uint8)
        strings = np.lib.stride_tricks.sliding_window_view(data, 12)[np.arange(n)]
        want = [max((shared(strings[j], strings[i]) for j in range(i)), default=0) for i in range(n)]
        assert longest_previous_factors(*suffix_order(strings)).tolist() == want


def test_first_copies_of_repeated_substrings_can_stay(spark):
    rng = random.Random(19)
    passage = " ".join(words(rng, 90))
    rows = [(9, passage), (3, "ab" * 300), (None, passage[40:]), (5, "é" * 150), (5, passage)]
    rows += [(k, " ".join(words(rng, 9)) + passage[k : 330 + k] + " ".join(words(rng, 5)) + passage[: 200 + k]) for k in range(10, 30)]
    rng.shuffle(rows)
    for at_once in (2000, 3):
        found = remove_repeated_substrings(docs_frame(spark, rows), keep_first=True, contexts_at_once=at_once).collect()
        seen = set()
        for r in sorted(found, key=lambda r: (r.doc_id is not None, r.doc_id, r.row)):
            text = next(t.encode() for i, t in rows if i == r.doc_id and len(t.encode()) == r.n_bytes)
            gone = set()
            for k in range(len(text) - 199):
                if text[k : k + 200] in seen:
                    gone.update(range(k, k + 200))
                seen.add(text[k : k + 200])
            assert r.kept == bytes(b for k, b in enumerate(text) if k not in gone), r.doc_id
        assert len(found) == len(rows)


def test_repeated_chunks_keep_the_first_copy_and_resist_shifts(spark):
    rng = random.Random(3)
    passage = " ".join(words(rng, 200))
    own = [" ".join(words(rng, 100)) for _ in range(3)]
    rows = [(1, own[0] + passage), (2, own[1] + "x" + passage), (3, own[2]), (4, None), (5, ""), (None, "alone")]
    found = {r.doc_id: r for r in remove_repeated_chunks(docs_frame(spark, rows)).collect()}
    assert found[1].text == rows[0][1] and found[3].text == own[2] and found[None].text == "alone"
    assert found[2].removed_bytes > 0.7 * len(passage) and own[1][:300] in found[2].text
    assert found[4].text == found[5].text == "" and found[4].n_chunks == 0
    assert remove_repeated_chunks(docs_frame(spark, [])).collect() == []


def test_short_repeated_passages_lose_most_of_their_text(spark):
    rng = random.Random(5)
    passages = [" ".join(words(rng, 50)) for _ in range(200)]
    around = lambda p: " ".join([*words(rng, 20), p, *words(rng, 20)])
    rows = [(k, around(p)) for k, p in enumerate(passages)] + [(1000 + k, around(p)) for k, p in enumerate(passages)]
    removed = {r.doc_id: r.removed_bytes for r in remove_repeated_chunks(docs_frame(spark, rows)).collect()}
    assert all(removed[k] == 0 and removed[1000 + k] > 0.5 * len(p) for k, p in enumerate(passages))


def test_equal_texts_are_cut_alike_behind_any_neighbour():
    rng = random.Random(6)
    for _ in range(300):
        text = " ".join(words(rng, 30)).encode()
        alone = chunk_cuts(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        before, after = (" ".join(words(rng, rng.randint(1, 9))).encode() for _ in range(2))
        starts = np.cumsum([0, len(before), len(text), len(after)])
        cuts = chunk_cuts(np.frombuffer(before + text + after, np.uint8), starts) - len(before)
        assert cuts[(cuts > 0) & (cuts <= len(text))].tolist() == alone.tolist()


def test_removed_chunks_leave_whole_characters_and_shared_phrases(spark):
    rng = random.Random(8)
    accented = lambda n: " ".join("".join(rng.choices("éßж語🙂ab", k=rng.randint(2, 8))) for _ in range(n))
    passage, phrase = accented(60), " ".join(words(rng, 12))[:70]
    rows = [(k, f"{accented(15)} {passage} {accented(15)}") for k in range(20)]
    rows += [(100 + k, f"{' '.join(words(rng, 30))} {phrase} {' '.join(words(rng, 30))}") for k in range(20)]
    found = {r.doc_id: r for r in remove_repeated_chunks(docs_frame(spark, rows)).collect()}
    for i, text in rows:
        left = found[i].text
        assert len(left.encode()) == len(text.encode()) - found[i].removed_bytes
        # What is left is the text's own beginning and end.
        cut = next((k for k, (a, b) in enumerate(zip(text, left)) if a != b), len(left))
        assert text.endswith(left[cut:])
        assert (found[i].removed_bytes > 0.6 * len(passage.encode())) == (0 < i < 100)
        assert i < 100 or left == text
