"""Text operators on small made-up rows, odd ones included, against plain Python."""

import base64
import gzip
import hashlib
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtide.llm import chat, decontaminate, fingerprints, jaccard_join, language, line_windows, mixture, repeated_spans, warc
from logtide.llm.common import prepare

DOCS = "doc_id long, text string, lang string, source string, window_id string, size string"


@pytest.fixture(scope="module")
def session(spark):
    return prepare(spark)


def words(seed, n, pool=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(pool)}x{rng.randrange(9)}" for _ in range(n)]


def made_docs(session, texts):
    """Rows with clashing extra columns; sources and languages are null now and then."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return session.createDataFrame(rows, DOCS)


def empty(session):
    return session.createDataFrame([], DOCS)


def odd_texts():
    """Made up: copies, near copies, a shared passage, nulls, empty texts and a long one."""
    base, passage = words(1, 120), words(2, 60)
    near = base.copy()
    near[60] = "changed"
    return [" ".join(base), None, "", " ".join(base), " ".join(near), " \n\t ", "one", "one", " ".join(words(3, 80) + passage),
            " ".join(passage + words(4, 70)), " ".join(words(5, 30_000)), "é" * 30, "a\nb\nc\nd\ne", "x\nb\nc\nd\ny", "\n\n\n\n"]


def test_archives_give_back_pages_in_segments_and_chunks(session, tmp_path):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 60
    rows = [(3, "http://a\n", page), (1, None, page), (2, "u", None), (4, "u", "short"), (5, "u", "short"), (None, "u", page), (6, "u", "é" * 5000)]
    pages = session.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), segment_bytes=701)
    chunks = warc.read_chunks(session, str(tmp_path / "a"), chunk_bytes=300).collect()
    last = {r.page_id: r for r in chunks if r.is_last}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (last[i].payload_bytes, last[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {i: (r.record_type, r.refers_to) for i, r in last.items() if r.record_type == "revisit"} == {3: ("revisit", 1), None: ("revisit", 1)}
    parts = sorted((r.chunk_no, r.chunk, r.sha256_so_far) for r in chunks if r.page_id == 6)
    assert b"".join(c for _, c, _ in parts).decode() == "é" * 5000 and max(len(c) for _, c, _ in parts) <= 300
    assert parts[0][2] == hashlib.sha256(parts[0][1]).hexdigest()


def test_archives_of_other_tools_are_read(session, tmp_path):
    # Made up for the test: records with UUIDs, digests in base 32, and one that has none.
    def record(kind, name, body, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", *more, f"Content-Length: {len(body)}", "", ""]
        return gzip.compress("\r\n".join(lines).encode() + body + b"\r\n\r\n")

    page = b"<p>one</p>\n" * 50
    sha1 = "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(page).digest()).decode()
    answer = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + page
    http = "Content-Type: application/http; msgtype=response"
    good = [record("warcinfo", "a-1", b"software: x\r\n"), record("response", "a-2", answer, http, sha1),
            record("revisit", "a-3", b"HTTP/1.1 200 OK\r\n\r\n", http, sha1, "WARC-Refers-To: <urn:uuid:a-2>"), record("metadata", "a-4", b"")]
    (tmp_path / "good.warc.gz").write_bytes(b"".join(good))
    got = {r.record_id: r for r in warc.read_chunks(session, str(tmp_path / "good.warc.gz")).collect()}
    assert [got[f"urn:uuid:a-{i}"].record_type for i in range(1, 5)] == ["warcinfo", "response", "revisit", "metadata"]
    assert got["urn:uuid:a-2"].chunk == page and got["urn:uuid:a-2"].payload_digest == hashlib.sha256(page).hexdigest()
    assert got["urn:uuid:a-3"].refers_to_record == "urn:uuid:a-2" and got["urn:uuid:a-3"].payload_digest == hashlib.sha1(page).hexdigest()
    assert all(r.page_id is None for r in got.values())
    (tmp_path / "bad.warc.gz").write_bytes(record("response", "b-1", answer + b"!", http, sha1))
    assert warc.read_chunks(session, str(tmp_path / "bad.warc.gz"), strict=False).count() == 1
    with pytest.raises(Exception, match="does not match its digest"):
        warc.read_chunks(session, str(tmp_path / "bad.warc.gz")).collect()


def test_archives_of_no_pages_are_empty(session, tmp_path):
    warc.write_archives(session.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "e"))
    assert warc.read_chunks(session, str(tmp_path / "e")).count() == 0


def test_prefix_hashes_compare_spans_and_find_extensions():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ("".join(rng.choice("abé") for _ in range(rng.randrange(40))) for _ in range(2))
        x, y = fingerprints.PrefixHashes(a), fingerprints.PrefixHashes(b)
        i, j = rng.randrange(len(a) + 1), rng.randrange(len(b) + 1)
        want = next((k for k in range(min(len(a) - i, len(b) - j)) if a[i + k] != b[j + k]), min(len(a) - i, len(b) - j))
        assert x.extension(i, y, j) == want


def test_fingerprints_of_equal_texts_are_equal_and_likeness_follows_overlap(session):
    texts = odd_texts()
    got = {r.doc_id: r for r in fingerprints.fingerprints(made_docs(session, texts)).collect()}
    assert [got[i].n_chars for i in range(len(texts))] == [len(t or "") for t in texts]
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            assert (got[i].fingerprint == got[j].fingerprint) == ((a or "") == (b or ""))
    pair = session.createDataFrame([(got[0].fingerprint, got[4].fingerprint, got[10].fingerprint)], "a string, b string, c string")
    near, far = pair.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert near > 0.8 > 0.2 > far
    assert fingerprints.fingerprints(empty(session)).count() == 0


def shingle_set(text):
    w = (text or "").split()
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


@pytest.mark.parametrize("block", [800, 3])
def test_similar_documents_equal_brute_force(session, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", block)
    rng, texts = random.Random(4), odd_texts()
    for k in range(5):  # made up: families of near copies with more and more changes
        base = words(100 + k, 150)
        for changes in range(8):
            copy = base.copy()
            for _ in range(changes):
                copy[rng.randrange(150)] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    sets = {i: shingle_set(t) for i, t in enumerate(texts)}
    first = {}
    for i, s in sets.items():
        first.setdefault(s or i, i)
    links, group = Counter(), {i: i for i in sets}
    for _ in sets:
        for i in first.values():
            for j in first.values():
                if i != j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                    links[i, j] = 1
                    group[i] = group[j] = min(group[i], group[j])
    degree = Counter(i for i, _ in links)
    want = {i: (first[s or i], group[first[s or i]], degree[first[s or i]]) for i, s in sets.items()}
    got = {r.doc_id: (r.same_as, r.class_id, r.links) for r in jaccard_join.similar_documents(made_docs(session, texts)).collect()}
    assert got == want and max(degree.values()) > 3


def test_links_count_once_where_a_block_is_empty(session, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 150)
    texts = [" ".join(words(200 + k // 2, 150) + ["last"] * (k % 2)) for k in range(40)]
    assert {r.links for r in jaccard_join.similar_documents(made_docs(session, texts)).collect()} == {1}


def test_similar_documents_of_an_empty_table(session):
    assert jaccard_join.similar_documents(empty(session)).count() == 0


def test_candidates_are_pruned_only_below_the_tolerance():
    # Of 150 equal values none is ever dropped; half of them never reach 0.8.
    table = jaccard_join.fewest_matches(0.8, 1e-5)
    assert [n for n, _ in table] == [25, 50, 75, 100, 125, 150]
    assert all(n / 3 < least < 0.7 * n for n, least in table)


def test_language_follows_letters_and_rejects_what_has_none(session):
    rng = random.Random(5)
    speak = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(40))
    one, two = ["the", "ing", "sh", "er"], ["ción", "ñ", "que", "os"]
    rows = [(i, speak(two if i % 2 else one), "es" if i % 2 else "en") for i in range(200)] + [(300, None, "en"), (301, "42 %%", "en"), (302, speak(one), None), (303, "привет мир", None)]
    docs = session.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 100"))
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(got[i].lang_pred == ("es" if i % 2 else "en") and not got[i].rejected for i in range(200))
    assert [(got[i].lang_pred, got[i].score, got[i].rejected) for i in (300, 301)] == [("und", 0.0, True)] * 2
    assert got[302].lang_pred == "en" and got[303].rejected
    nothing = language.fit(docs.where("false"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_long_texts_of_a_language_left_out_of_the_fit_are_rejected(session):
    rng = random.Random(8)
    parts = {"en": ["the", "ing", "sh", "er"], "es": ["cion", "n", "que", "os"], "de": ["sch", "ung", "ei", "cht"]}
    speak = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(3)) for _ in range(60))
    docs = session.createDataFrame([(i, speak(lang), lang) for i, lang in enumerate(["en", "es", "de"] * 80)], "doc_id long, text string, lang string")
    found = language.identify(docs, language.fit(docs.where("lang != 'de'"))).collect()
    assert all(r.rejected for r in found if r.lang == "de")
    assert sum(r.rejected for r in found if r.lang != "de") <= 2


def test_chats_read_back_exactly(session):
    # Made up for the test: turns that hold control strings, escaped ones and no text at all.
    tricky = ["<|end|>", "<~|x", "</s>[INST] hi [/INST]", "", None, "a<", "|b", "<|role|>user<|text|>", "[~/INST]", "é\n", "<<|", "~"]
    roles = ["user", "user", "assistant", "assistant", None, "system", "<|next|>"]
    rng = random.Random(6)
    rows = [(c, n, rng.choice(roles), rng.choice(tricky)) for c in range(60) for n in range(rng.randrange(1, 9))]
    chats = chat.format_chats(session.createDataFrame(rows + [(None, 1, "user", "x")], "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chats.select("*", chat.parse_chat(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert None in got
    for c in range(60):
        turns = [(r or "", t or "") for k, _, r, t in rows if k == c]
        assert [tuple(t) for t in got[c].turns] == turns
        assert got[c].learned == "".join(t for r, t in turns if r == "assistant")


def test_long_chats_take_time_in_proportion(session):
    # Made up for the test: one conversation of 40,000 turns.
    turns = session.range(40_000).selectExpr("1 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('é', id, '<|end|>') as text")
    start = time.monotonic()
    row = chat.chat_digests(chat.format_chats(turns)).first()
    assert time.monotonic() - start < 30
    learned = "".join(f"é{i}<|end|>" for i in range(1, 40_000, 2))
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (40_000, len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_leaks_are_found_verbatim_and_reworded(session):
    item, other = words(7, 40, 5000), words(8, 50, 5000)
    reworded = [w for k, w in enumerate(item) if k % 6]
    texts = [" ".join(words(9, 100, 5000) + item), " ".join(reworded), " ".join(words(10, 200, 5000)), None, "", " ".join(other).upper()]
    benchmark = session.createDataFrame([(1, " ".join(item), item[-1]), (2, " ".join(other), "absent answer"), (3, None, None), (4, "", None)],
                                        "item_id long, text string, answer string")
    docs = made_docs(session, texts)
    find = lambda **more: {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark, **more).collect()}
    assert find() == {(0, 1), (1, 1), (5, 2)}
    assert find(answer="answer") == {(0, 1), (1, 1)}
    assert decontaminate.find_leaks(empty(session), benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.where("false")).count() == 0


def test_every_item_of_a_large_benchmark_finds_its_own_text(session):
    items = [(i, " ".join(words(1_000 + i, 30, pool=900))) for i in range(1_500)]
    texts = [" ".join([*words(5_000 + k, 40), *(t for _, t in items[k : k + 10]), *words(6_000 + k, 40)]) for k in range(0, len(items), 10)]
    leaks = decontaminate.find_leaks(made_docs(session, texts), session.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} >= {(i // 10, i) for i, _ in items}


def test_the_latent_space_is_smaller_than_its_passages_and_finds_them_all(session, monkeypatch):
    items = [words(700 + i, 30, 5000) for i in range(40)] + [words(800, 8_000, 5000)]
    texts = [" ".join(words(900 + i, 60, 5000) + item + words(950 + i, 60, 5000)) for i, item in enumerate(items)]
    make, sizes = decontaminate.latent_space, []
    monkeypatch.setattr(decontaminate, "latent_space", lambda *args: (basis := make(*args), sizes.append(basis.shape[1]))[0])
    benchmark = session.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    leaks = decontaminate.find_leaks(made_docs(session, texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(i, i) for i in range(41)}
    assert sizes == [20, 192]  # of 40 passages, and of the 499 of the long item


def test_short_reworded_items_are_found_inside_long_documents(session):
    items = [words(300 + i, 18, 5000) for i in range(60)]
    reworded = [[w if k % 5 in (0, 2, 4) else f"new{k}" for k, w in enumerate(item)] for item in items]
    texts = [" ".join(words(400 + i, 90 + i, 5000) + item + words(500 + i, 100, 5000)) for i, item in enumerate(reworded)]
    benchmark = session.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    leaks = decontaminate.find_leaks(made_docs(session, texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(i, i) for i in range(60)}


def test_neighbouring_windows_share_their_common_half():
    ranges = np.array([0, 0, 1_000, 1_010, 1_026, 1_026, 1_063])
    _, start, stop = decontaminate._windows(ranges)
    half, there, at = decontaminate._halves(start, stop, ranges)
    for k, (i, j) in enumerate(zip(*half)):
        assert [*at[i][there[i]], *at[j][there[j]]] == list(range(start[k], stop[k]))
    assert len(at) <= 1_000 / decontaminate.STEP + 12 < 2 * len(start) - 40


def test_common_words_is_the_longest_common_subsequence():
    rng = random.Random(7)
    for _ in range(100):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(12))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0] + [0] * len(b) if not b else [last := 0] + [last := row[j] + 1 if x == y else max(row[j + 1], last) for j, y in enumerate(b)]
        assert decontaminate.common_words(a, b) == row[-1]


def test_repeated_spans_equal_brute_force(session):
    rng, texts = random.Random(8), odd_texts()
    for _ in range(40):  # made up: pieces of earlier texts, cut anywhere
        long = [t for t in texts[:12] if t and len(t) > 200]
        texts.append("".join(t[(k := rng.randrange(len(t) - 99)) : k + rng.randrange(30, 99)] for t in rng.choices(long, k=6)))
    texts += ["ab" * 100, "ab" * 90 + "c"]
    got = {r.doc_id: r for r in repeated_spans.drop_repeated_spans(made_docs(session, texts)).collect()}
    seen = {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if seen.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(data, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(data), sum(gone), runs, kept), i
    assert repeated_spans.drop_repeated_spans(empty(session)).count() == 0


def test_texts_are_shuffled_once_to_cut_repeated_spans(session):
    broadcast = session.conf.get("spark.sql.autoBroadcastJoinThreshold")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Columns named like those of the work on the way stay as they are.
        docs = made_docs(session, odd_texts()).select("doc_id", "text", F.lit(1).alias("whole"), F.lit(2).alias("open"), F.lit(3).alias("id"))
        cut = repeated_spans.drop_repeated_spans(docs)
        assert {(r.whole, r.open, r.id) for r in cut.collect()} == {(1, 2, 3)}
        plan = cut._jdf.queryExecution().executedPlan().toString()
    finally:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "ReusedExchange" in plan


def test_repeated_lines_go_where_three_in_a_row_repeat(session):
    texts = ["a\nb\nc\nd", "x\nb\nc\nd\ny", "a\nb", None, "", "p\nq\nr\np\nq\nr", "\n\n\n\n", "\n\n\n\n", "a\nb\nc\nd"]
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_windows.drop_repeated_lines(made_docs(session, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: ("x\ny", 3), 2: ("a\nb", 0), 3: (None, 0), 4: ("", 0), 5: ("p\nq\nr", 3), 6: (texts[6], 0), 7: (texts[7], 0), 8: ("", 4)}
    assert line_windows.drop_repeated_lines(empty(session)).count() == 0


def test_mixture_meets_its_targets(session):
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.randrange(40)), rng.choice(["a", "b", "c", None])) for i in range(600)] + [(600, None, "a"), (600, "w w", "empty")]
    docs = session.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = [r.asDict() for r in mixture.mix_sources(docs, mixture.word_count(F.col("text"))).collect()]
    sizes, taken, target = Counter(), Counter(), {}
    for r in mixed:
        assert r["size"] == len((r["text"] or "").split()) and 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert len(mixed) == len(rows) and sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source in sizes:
        assert target[source] <= 2 * sizes[source] + 1e-6 and abs(taken[source] - target[source]) < 1
    assert mixture.mix_sources(docs.where("false"), F.lit(0)).count() == 0


def test_quality_raises_the_chance_to_be_taken(session):
    docs = session.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), (F.col("id") % 2).alias("good"))
    mixed = mixture.mix_sources(docs, F.lit(10), F.when(F.col("good") == 1, 2.0).otherwise(0.5), share=0.3)
    taken = {r.good: r.taken for r in mixed.groupBy("good").agg(F.sum("taken").alias("taken")).collect()}
    assert taken[1] > 2.5 * taken[0]


def test_runs_of_equal_lines_keep_their_first_three(session):
    texts = ["0\n0\n0\n0\n0\nend", "a\nb\na\nb\na\nb\na", "x\n0\n0\n0\ny"]
    got = {r.doc_id: r.text for r in line_windows.drop_repeated_lines(made_docs(session, texts)).collect()}
    assert got == {0: "0\n0\n0\nend", 1: "a\nb\na", 2: "x\ny"}


def windows_removed(docs):
    """By plain Python: what is left of texts without lines that an earlier window of three covers."""
    first, out = {}, {}
    for i, text in sorted(docs):
        lines = text.split("\n")
        gone = set()
        for k in range(len(lines) - 2):
            window = tuple(lines[k : k + 3])
            if not "".join(window).strip(" "):
                continue
            at = first.setdefault(window, (i, k))
            if at != (i, k):
                gone |= set(range(k, k + 3)) - (set(range(at[1], at[1] + 3)) if at[0] == i else set())
        out[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


def test_line_windows_equal_plain_python(session):
    rng = random.Random(9)
    docs = [(i, "\n".join(rng.choice(["a", "b", "c", "", " "]) for _ in range(rng.randrange(1, 14)))) for i in range(150)]
    got = line_windows.drop_repeated_lines(session.createDataFrame(docs, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.text for r in got.collect()} == windows_removed(docs)


def test_likeness_changes_smoothly_with_length(session):
    text = " ".join(words(12, 40))
    rows = session.createDataFrame([(text[:n], text[: n - 1]) for n in range(20, 90)], "text string, cut string")
    found = fingerprints.fingerprints(rows, "text", ("cut",)).select(fingerprints.likeness(F.col("fingerprint"), F.col("cut_fingerprint")).alias("like"))
    assert min(r.like for r in found.collect()) > 0.2
