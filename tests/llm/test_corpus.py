"""Corpus operators against plain Python over small corpora built here.

All texts are made up for the tests; some rows are odd on purpose: NULL ids and
texts, repeated rows and ids, and extra columns named like working columns.
"""

import hashlib
import random
from collections import Counter

import pytest

from callgate.llm import decontamination, exact_dedup, language_model, line_dedup, near_duplicates, pseudonyms, quality, repeated_passages, source_mix, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, digest string, class long"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ru", "te", "sha", "no") for b in ("da", "ven", "lis", "po", "ri", "ka")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) + rng.choice(["", "", "", ",", ".", ".\n"]) for _ in range(words))


def variant(text: str, at: int) -> str:
    words = text.split(" ")
    words[at] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base, other = prose(1, 150), prose(2, 120)
    texts = [(i, prose(100 + i, 5 + 9 * i)) for i in range(12)]
    texts += [(20 + i, variant(base, 10 * i)) for i in range(6)] + [(30, base), (31, base), (31, base), (32, base.upper())]
    texts += [(33, other), (33, other + " more"), (None, other), (40, None), (41, ""), (42, " \n\t"), (43, "one"), (44, "One"), (45, "a\n\nb\n")]
    texts += [(50, prose(3, 30) + "\n" + base[:700] + "\n" + prose(4, 30)), (51, "x" * 900)]
    return texts


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "xx", f"s{k % 3}" if k % 7 else None, 0, k, "d", 1) for k, (i, t) in enumerate(rows)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(df, *columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def lowered(text):
    return (text or "").encode().translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))


def test_exact_copies(docs, rows, empty):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    want = Counter((i, max((k for k in groups[t or ""] if k is not None), default=None), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    assert counted(exact_dedup.exact_copies(docs), "doc_id", "keep_id", "group_size", "text_sha256") == want
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_copies(empty).count() == exact_dedup.drop_exact_copies(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    def shingles(t):
        w = lowered(t).split()
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets, parent = [shingles(t) for _, t in rows], list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 90 * len(a | b):
                parent[root(i)] = root(j)
    lowest = {root(k): min(i for m, (i, _) in enumerate(rows) if root(m) == root(k) and i is not None) for k in range(len(rows))}
    want = Counter((i, len(sets[k]), lowest[root(k)]) for k, (i, _) in enumerate(rows))
    assert counted(near_duplicates.similar_groups(docs, 3, 90), "doc_id", "n_shingles", "component_id") == want
    assert near_duplicates.similar_groups(empty).count() == 0


def test_repeated_passages_match_every_window(docs, rows, empty):
    length, raws = 60, [(i, (t or "").encode()) for i, t in rows]
    often = Counter(raw[j : j + length] for _, raw in raws for j in range(len(raw) - length + 1))
    want = Counter()
    for i, raw in raws:
        gone = [False] * len(raw)
        for j in range(len(raw) - length + 1):
            if often[raw[j : j + length]] > 1:
                gone[j : j + length] = [True] * length
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want[i, len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest()] += 1
    got = repeated_passages.without_repeats(docs, length=length, gram=20)
    assert counted(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == want
    assert repeated_passages.without_repeats(empty).count() == 0


def test_repeated_passages_leave_no_shuffle_for_later_steps(docs):
    texts = docs.selectExpr("unhex(sha2(text, 256)) AS key", "1L AS copies", "cast(text AS binary) AS text").filter("octet_length(text) >= 60").dropDuplicates(["key"])
    spans = repeated_passages.repeated_spans(texts, length=60, gram=20)
    assert spans.count() and "Exchange" not in spans._jdf.queryExecution().executedPlan().toString()


def test_a_line_in_many_texts_is_not_sorted_in_one_task(spark, monkeypatch):
    most, search = 10, repeated_passages._sorted_spans

    def bounded(length):
        spans = search(length)

        def checked(table):
            assert max(Counter(table.column("anchor").to_pylist()).values()) <= most
            return spans(table)

        return checked

    monkeypatch.setattr(repeated_passages, "PER_TASK", most)
    monkeypatch.setattr(repeated_passages, "_sorted_spans", bounded)
    line = prose(5, 12)[:50]
    rows = [(i, prose(300 + i // 2 % 20, 20)[-40:] + line + prose(400 + i % 30, 20)[:40]) for i in range(60)]
    test_repeated_passages_match_every_window(spark.createDataFrame(rows, "doc_id long, text string"), rows, spark.createDataFrame([], SCHEMA))


def test_deep_shallow_order_is_the_sorted_order():
    rng = random.Random(5)
    strings = [b"".join(rng.choice([b"ab" * 20, b"ab" * 19 + b"a", b"c"]) for _ in range(rng.randrange(5))) for _ in range(300)]
    order, shared = repeated_passages.deep_shallow_sort(strings, repeated_passages.np.zeros(300, int))
    in_order = [strings[i] for i in order]
    assert in_order == sorted(strings)
    for a, b, n in zip(in_order, in_order[1:], shared[1:]):
        assert a[:n] == b[:n] and (a[n : n + 1] != b[n : n + 1] or a == b)


def test_contamination_matches_every_window(spark, docs, rows, empty):
    items = [("q1", rows[3][1]), ("q2", " ".join(rows[5][1].split()[4:18]).upper()), ("q3", "One!"), ("q3", None), (None, "kada kada"), ("q5", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = decontamination.words_of
    windows = {}
    for item, text in items:
        w = words(text or "")
        size = min(10, len(w))
        for j in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[j : j + size]), set()).add(item or "")
    want = Counter()
    for i, text in rows:
        w, hit, found = words(text or ""), set(), set()
        for window, of in windows.items():
            for j in range(len(w) - len(window) + 1):
                if tuple(w[j : j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    found |= of
        want[i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()] += 1
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256")
    assert counted(decontamination.contamination(docs, benchmark), *columns) == want
    blocks = decontamination.with_matches(docs, benchmark, block_bytes=200).select("row.doc_id", "found.n_hit")
    assert counted(blocks, "doc_id", "n_hit") == counted(decontamination.contamination(docs, benchmark), "doc_id", "n_hit")
    assert decontamination.contamination(empty, benchmark).count() == 0


def test_mix_meets_its_targets(spark, empty):
    docs = spark.createDataFrame([(i, prose(i, 1 + i % 40), ["a", "b", "b", "c", None][i % 5]) for i in range(400)], "doc_id long, text string, source string")
    sources = {r["source_size"]: r for r in source_mix.mixed_words(docs).groupBy("source_size", "target").agg({"taken": "sum", "size": "sum", "copies": "max"}).collect()}
    assert sum(r["target"] for r in sources.values()) == pytest.approx(1.5 * sum(sources))
    for size, r in sources.items():
        assert r["target"] <= 2 * size + 1e-6 and r["max(copies)"] <= 2 and abs(r["sum(taken)"] - r["target"]) <= 2
    mixed = source_mix.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert counted(mixed, "doc_id") == Counter({(r["doc_id"],): r["copies"] for r in source_mix.mixed_words(docs).collect() if r["copies"]})
    assert source_mix.mixed_words(empty).count() == 0


def test_repeated_lines_go_after_their_first_place(spark, docs, empty):
    block = "\n".join(prose(70 + i, 6).replace("\n", " ") for i in range(12))
    pages = spark.createDataFrame([(1, "top\n" + block), (2, "a\nb\nc\n" + block + "\nend"), (3, "alone\n\n")], "doc_id long, text string")
    left = {r["row"]["doc_id"]: r for r in line_dedup.with_unique_lines(pages).collect()}
    assert left[1]["text"] == "top\n" + block and left[3]["text"] == "alone\n\n"
    assert left[2]["n_removed"] == 12 and left[2]["text"] == "a\nb\nc\nend"
    assert left[2]["n_lines"] - left[2]["n_removed"] == left[2]["text"].count("\n") + 1
    assert line_dedup.with_unique_lines(docs).count() == docs.count() and line_dedup.with_unique_lines(empty).count() == 0


def test_repeated_lines_match_every_two_lines(spark):
    rng = random.Random(8)
    texts = [(i // 2 if i % 9 else None, "\n".join(rng.choice(["a", "b", "c", "d", "e", "f", "g h", "", " "]) for _ in range(rng.randrange(1, 9)))) for i in range(60)]
    texts += [(70, "x\nx\nx"), (71, "y\ny\ny\ny\ny"), (72, "v\n\nw"), (73, "1\nv\n\nw\n2"), (73, "1\nv\n\nw\n2")]
    first, gone = {}, {}
    # Texts of one id have no order of their own here, so each id has one text.
    texts = list({i: (i, t) for i, t in texts}.values()) + [texts[-1]]
    for i, text in sorted(set(texts), key=lambda row: (row[0] is None, row[0])):
        lines = text.split("\n")
        full = [k for k, line in enumerate(lines) if line.strip()]
        gone[i] = set()
        for a, b in zip(full, full[1:]):
            of, end = first.setdefault((lines[a], lines[b]), (i, b))
            if of != i or a > end:
                gone[i].update(range(a, b + 1))
    want = Counter((i, "\n".join(line for k, line in enumerate(t.split("\n")) if k not in gone[i]), t.count("\n") + 1, len(gone[i])) for i, t in texts)
    got = line_dedup.with_unique_lines(spark.createDataFrame(texts, "doc_id long, text string")).select("row.doc_id", "text", "n_lines", "n_removed")
    assert counted(got, "doc_id", "text", "n_lines", "n_removed") == want


def test_pseudonyms_keep_format_and_identity(spark, docs, empty):
    permute = pseudonyms.Permutation(b"key")
    assert sorted(permute(i, 777, "x") for i in range(777)) == list(range(777))
    # Invented values in valid formats.
    text = "on 2031-02-03 or 03.02.2031 from 42.7.35.254, card 4111 1111 1111 1111, DE89 3704 0044 0532 0130 00, not 2031-02-30 or 999.1.1.1"
    new, n = pseudonyms.pseudonymized(text, permute)
    assert n == 5 and new.endswith("not 2031-02-30 or 999.1.1.1") and new == pseudonyms.pseudonymized(text, permute)[0]
    iso, dotted = new.split()[1], new.split()[3]
    assert iso.split("-") == dotted.split(".")[::-1] and iso != "2031-02-03"
    card = new.split("card ")[1][:19].replace(" ", "")
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert pseudonyms.with_pseudonyms(docs, b"k").count() == docs.count() and pseudonyms.with_pseudonyms(empty, b"k").count() == 0


def test_pseudonyms_do_not_depend_on_the_text_that_follows():
    permute = pseudonyms.Permutation(b"key")
    # Invented or published example values in valid formats.
    values = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "SE4550000000058398257466", "NO93 8601 1117 947"]
    values += ["4111 1111 1111 1111", "4111111111111111", "3782 822463 10005", "2031-02-03", "3.2.2031", "2/3/2031", "+1 555 234 5678", "(555) 234-5678"]
    values += ["+49 30 901820", "+44 20 7946 0958", "+33 1 23 45 67 89", "0049 30 901820", "020 7946 0958", "01 23 45 67 89", "+49 (0)30 901820"]
    for value in values:
        alone, n = pseudonyms.pseudonymized(value, permute)
        assert n == 1 and alone != value and [c for c in alone if not c.isalnum()] == [c for c in value if not c.isalnum()]
        for after in (" EUR", " 12/27", " 123", " A1", ", 7 times", ".", " then"):
            assert pseudonyms.pseudonymized("to " + value + after, permute)[0].startswith("to " + alone), value + after
    iso = pseudonyms.pseudonymized("2031-02-03", permute)[0]
    assert pseudonyms.pseudonymized("2031-02-03T10:15", permute) == (iso + "T10:15", 1)
    day = [int(part) for part in iso.split("-")]
    assert [int(part) for part in pseudonyms.pseudonymized("3.2.2031", permute)[0].split(".")] == day[::-1]
    card = pseudonyms.pseudonymized("4111 1111 1111 1111", permute)[0]
    assert pseudonyms.pseudonymized("DE12 4111 1111 1111 1111 OK", permute)[0] == f"DE12 {card} OK"


def test_classifiers_separate_held_out_documents(spark, docs, empty):
    rng, rows, labels = random.Random(9), [], []
    for i in range(600):
        text, junk, toxic = prose(1000 + i, 60), i % 6 == 0, i % 5 == 0
        words = text.split()
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["grobnik", "grobnika", "snarvel"])  # invented insults
        text = " ".join(w.upper() + "!!" for w in words) if junk else " ".join(words)
        rows.append((i, text))
        labels.append((i, int(not junk), int(toxic)))
    corpus, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for scores, name in ((quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")):
        held = scores(corpus, known).filter("held_out").join(known, "doc_id").collect()
        assert sum(r["predicted"] == r[name] for r in held) >= 0.95 * len(held)
        odd = scores(docs, known.limit(0)).collect()
        assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)
        assert scores(empty, known).count() == 0


def test_language_model_counts_and_probabilities(spark, docs, rows, empty):
    import math
    import zlib

    parts = [(i, zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2, language_model.words_of(t or "")) for i, t in rows]
    counts = Counter(w for _, held_out, words in parts if not held_out for w in words)
    total = sum(counts.values())
    want = Counter((i, h, len(w), sum(counts[x] > 0 for x in w), round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 5)) for i, h, w in parts)
    got = language_model.text_scores(docs).collect()
    assert Counter((r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], round(r["base_score"], 5)) for r in got) == want
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in got)
    assert language_model.text_scores(empty).count() == 0


def test_predictions_of_known_words_are_not_copied_for_new_ones():
    import tracemalloc

    import numpy as np

    slots, words = language_model.OFFSETS[-1], [b"%d" % i for i in range(60_000)]
    predictors = (language_model.huffman_code({}), np.ones(slots, np.float16), np.zeros(slots, np.int8))
    tracemalloc.start()
    lexicon = language_model.Lexicon(predictors)
    known = lexicon.numbered([(1, words)])
    lexicon.look_up()
    new = lexicon.numbered([(1, [*words, b"new"]), (2, words[:2])])
    before = tracemalloc.get_traced_memory()[0]
    tracemalloc.reset_peak()
    lexicon.look_up()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert new.tolist() == [*known.tolist(), 60_000, 60_001, 60_002] and len(lexicon.bounds) == 60_004
    assert most < before + lexicon.inputs.nbytes / 2


def test_coding_errors_move_the_weights_of_a_text():
    import math

    import numpy as np

    rng = np.random.default_rng(5)
    contexts, step = len(language_model.SLOT_BITS), language_model.STEP_BITS
    bounds = np.cumsum([1, *rng.integers(9, 90, 40)])  # of the bits of 40 words, after one that fills up
    inputs = np.column_stack([np.zeros(contexts), rng.normal(1, 2, (contexts, bounds[-1] - 1))]).astype(np.float32)
    gates = rng.integers(0, len(language_model.WEIGHTS), bounds[-1]).astype(np.int8)
    texts = [rng.integers(0, 40, n) for n in (70, 1, 0, 9, 33)]

    def cost(text, rate):
        weights, total = language_model.WEIGHTS.astype(float), 0.0
        bits = [bit for word in text for bit in range(bounds[word], bounds[word + 1])]
        for at in range(0, len(bits), step):
            moved = weights.copy()
            for bit in bits[at : at + step]:
                right = 1 / (1 + math.exp(-weights[gates[bit]] @ inputs[:, bit]))
                total += math.log10(right)
                moved[gates[bit]] += rate * (1 - right) * inputs[:, bit]
            weights = moved
        return total

    got = language_model.coding_costs(texts, inputs, gates, bounds)
    assert got == pytest.approx([cost(text, language_model.RATE) for text in texts], rel=1e-4)
    assert abs(got[0] - cost(texts[0], 0)) > 1  # weights that stay put give another result
