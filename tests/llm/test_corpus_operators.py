"""Corpus operators on small rows made up for these tests, against libraries and brute force."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tollgate.llm import (
    decontaminate,
    language_mixture,
    ngram_join,
    piece_transducer,
    quality_classifier,
    quality_rules,
    token_counts,
    token_files,
    warc,
    wrapper,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n long, family string"
ODD_TEXTS = [None, "", " \n\t", "one", "a b c d", "Hello,  world!\n\nIt's 12.5% <|endoftext|> é①中", "x" * 5000, "word " * 30000, "same text here twice over", "same text here twice over", "  a   b \u0085"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with columns whose names clash with those the operators use."""
    return spark.createDataFrame([(i, t, None if i % 3 else "en", None, None, 1, "f") for i, t in enumerate(ODD_TEXTS)], DOCS).cache()


@pytest.fixture(scope="module")
def documents(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(900)]
    texts = list(ODD_TEXTS)
    for size in (4, 9, 40, 150, 400):
        base = [rng.choice(words) for _ in range(size)]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + size // 40)):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_token_counts_match_the_library(odd, documents):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for docs in (odd, documents):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        for r in token_counts.token_counts(docs, path).collect():
            n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 2048)


def test_windows_widen_until_they_align():
    from tollgate.llm.units import library_units

    table = library_units(tokenizer("word_bpe_49k.json"))
    text = ("short words and then " + "é" * 300 + " more. ") * 20
    data = np.frombuffer(text.encode(), np.uint8)
    assert {token_counts.count_in_windows(table, data, window, 8) for window in (64, 100, 257, 1 << 20)} == {len(table.encode([text])[0])}


def test_token_files_hold_the_library_ids_in_order(spark, odd, documents, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for k, docs in enumerate((odd, documents)):
        out = str(tmp_path / str(k))
        token_files.write_token_files(docs, path, out, shards=3)
        found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(spark, out).collect()}
        at = 0
        for r in sorted(docs.collect(), key=lambda r: r.doc_id):
            ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
            assert found[r.doc_id] == (at, len(ids), zlib.crc32(ids))
            at += len(ids)


def test_any_range_of_a_block_can_be_decoded():
    ids = np.random.default_rng(1).zipf(1.3, 20000).clip(0, 900)
    seq, rules, rounds = token_files.compress(ids, 1 << 15)
    assert len(seq) < len(ids)
    block = {"symbols": token_files._packed(seq), "rules": token_files._packed(rules.ravel()), "rounds": rounds, "first_symbol": 1 << 15}
    for a, b in ((0, None), (0, 1), (777, 5003), (19999, 20000)):
        assert (token_files.read_ids(block, a, b) == ids[a:b]).all()


def test_pieces_match_the_library_and_decode(odd, documents):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for docs in (odd, documents):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        rows = piece_transducer.encode(docs, path)
        assert all(r.ids == library.encode(texts[r.doc_id]) and r.restored and r.n_tokens == len(r.ids) for r in rows.collect())
        assert {r.doc_id: r.text for r in piece_transducer.decode(rows, path).collect()} == texts


def test_archives_return_every_payload(spark, tmp_path):
    pages = ["", None, "é" * 600, "é" * 600, "x" * 999, "x" * 999, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb" * 9, "é" * 600]
    rows = spark.createDataFrame([(i, f"http://h/{i} x\r\ny" if i else None, p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    warc.write_warc(rows, str(tmp_path / "w"), most=50)
    found = {r.page_id: r for r in warc.read_pages(spark, str(tmp_path / "w")).collect()}
    for i, p in enumerate(pages):
        raw = (p or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 7) if i in (2, 3) else ("response", None))


def test_main_text_leaves_the_site_out(spark):
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><header>Top</header><nav><a href=/>Menu</a></nav>
      <div class="cookie-notice">Cookies</div><div><div>Our motto stays</div><article><h1>Title {0}</h1><p>First &amp; <b>bold</b>{0}\n line<p>Second {0}<ul><li>One {0}<li>Two {0}</ul></article>
      <div id=comments><p>Nice</p></div></div><aside>Side</aside><form>Name</form><footer>&copy;</footer>"""
    rows = spark.createDataFrame([(i, "http://host/a", page.format(i)) for i in range(60)] + [(98, None, None), (99, "x", "<p")], "page_id long, url string, html string")
    found = {r.page_id: r for r in wrapper.main_text(rows).collect()}
    assert all(found[i].text == f"Title {i}\n\nFirst & bold{i} line\n\nSecond {i}\n\nOne {i}\n\nTwo {i}" for i in range(60))
    assert (found[98].text, found[98].n_chars, found[99].text) == ("", 0, "")


def test_templates_of_hosts_with_copies_and_layouts(spark):
    page = "<body><div class=top>Our motto stays</div><article><p>Story {0}</p><p>More of {0}, at greater length</p></article></body>"
    other = "<body><section><p>List {0}</p></section></body>"
    near_copy = "<body><main><p>Visit {0}</p><p>One long report that all of these pages hold</p></main></body>"
    html = [page.format(i) for i in range(40)] + [page.format(0)] * 140 + [other.format(i) for i in range(10)] + [near_copy.format(i) for i in range(9)]
    rows = spark.createDataFrame([(i, "http://host/a", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = [r.text for r in wrapper.main_text(rows).orderBy("page_id").collect()]
    assert found[:180] == [f"Story {i}\n\nMore of {i}, at greater length" for i in [*range(40), *[0] * 140]]
    assert found[180:190] == [f"List {i}" for i in range(10)]
    assert found[190:] == [f"Visit {i}\n\nOne long report that all of these pages hold" for i in range(9)]


def test_template_text_below_long_articles_is_left_out(spark):
    html = ["<body>" + "".join(f"<p>Part {k} of {i}</p>" for k in range(60 + 10 * i)) + "<p>All rights reserved</p></body>" for i in range(9)]
    rows = spark.createDataFrame([(i, "http://host/a", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in wrapper.main_text(rows).collect()} == {i: "\n\n".join(f"Part {k} of {i}" for k in range(60 + 10 * i)) for i in range(9)}


def test_leaks_are_found_with_edits_and_clean_texts_left(spark):
    rng = random.Random(7)
    text = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n))
    items = [text(40) for _ in range(5)]
    edited = items[1][:60] + "zz" + items[1][61:170] + items[1][172:]
    docs = [text(300), text(50) + " " + items[0].upper() + text(9), text(99) + edited, items[2], None, "", text(2000)]
    rows = decontaminate.leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame([*enumerate(items), (9, None), (8, "")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in rows.collect()} == {(1, 0), (2, 1), (3, 2)}


def test_every_quote_of_a_dozen_words_is_a_leak():
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnop ") for _ in range(n))
    item = "x" + letters(238) + "x"
    quotes = [item[at : at + size] for size in (decontaminate.PASSAGE, 100, 130) for at in range(len(item) - size + 1)]
    texts = [(letters(150) + "--" + q + "--" + letters(150)).encode() for q in quotes]
    offsets = np.cumsum([0, *map(len, texts)])
    found = decontaminate.WindowIndex([(1, item)]).search(np.frombuffer(b"".join(texts), np.uint8), offsets)
    assert {doc for doc, _ in found} == set(range(len(quotes)))


def test_rules_count_and_keep_plain_texts(documents, odd):
    for docs in (documents, odd):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        rows = quality_rules.judged(docs).collect()
        for r in rows:
            w = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
            lines = [x for x in texts[r.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
            seen, again = {}, set()
            for i in range(len(w) - 7):
                first = seen.setdefault(tuple(w[i : i + 8]), i)
                if first != i:
                    again |= {*range(first, first + 8), *range(i, i + 8)}
            assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
            assert r.base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w)) and not (r.base_failed and r.kept)
        assert len(rows) == len(texts)


def test_perplexity_rejects_junk_that_passes_the_counts(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality_rules.judged(spark.read.parquet(f"{sf001}/documents.parquet")).where("not base_failed").join(labels, "doc_id").collect()
    kept = {quality: np.mean([r.kept for r in rows if r.quality == quality]) for quality in (0, 1)}
    assert kept[0] < 0.5 and kept[1] > 0.95


def plain_kneser_ney(words: list[str]) -> dict[str, float]:
    """Probability of the last character of each sequence by the textbook formulas, one at a time."""
    order = quality_rules.ORDER
    runs = {w: [(" " * order + w + " ")[i + 1 : i + 1 + order] for i in range(len(w) + 1)] for w in words}
    counts = {order: Counter(r for w in words for r in runs[w])}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(r[1:] for r in counts[size + 1])

    def probability(run: str) -> float:
        n, size = counts[len(run)], len(run)
        c = [max(1, sum(v == i for v in n.values())) for i in range(5)]
        cut = [min(0.9 * i, max(0.1, i - (i + 1) * c[1] / (c[1] + 2 * c[2]) * c[i + 1] / c[i])) for i in (1, 2, 3)]
        same = [v for r, v in n.items() if r[:-1] == run[:-1]]
        below = probability(run[1:]) if size > 1 else 1 / 256
        return (n[run] - cut[min(n[run], 3) - 1] + sum(cut[min(v, 3) - 1] for v in same) * below) / sum(same)

    return {r: probability(r) for r in counts[order]}


def test_sequence_probabilities_equal_textbook_kneser_ney(spark):
    texts = ["the cat sat on the mat", "a cat and a hat the theme", None, "", "ab abc abcdefgh abba the"]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    found = quality_rules.smoothed(quality_rules.count_sequences(docs)).collect()
    expected = plain_kneser_ney(" ".join(t for t in texts if t).split())
    assert {r.sequence.to_bytes(quality_rules.ORDER).decode(): r.p for r in found} == pytest.approx(expected)


def test_sequences_looked_up_by_a_join_score_alike(documents, odd):
    for docs in (documents, odd):
        sent, joined = ({r.doc_id: r for r in quality_rules.judged(docs, n).collect()} for n in (quality_rules.SENT_SEQUENCES, 20))
        assert {d: r.perplexity for d, r in joined.items()} == pytest.approx({d: r.perplexity for d, r in sent.items()}, rel=1e-5)
        assert {d: r.kept for d, r in joined.items()} == {d: r.kept for d, r in sent.items()}


def test_classifier_and_languages_on_held_out_rows(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    truth = {r.doc_id: r.quality for r in labels.collect()}
    held = [(truth[r.doc_id], r.predicted) for r in quality_classifier.scored(docs, labels).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([a == b for a, b in held]) > 0.9
    lang = {r.doc_id: r.lang for r in docs.collect()}
    held = [(lang[r.doc_id], r.lang_pred) for r in language_mixture.identified(docs).collect() if r.held_out and lang[r.doc_id]]
    assert np.mean([a == b for a, b in held]) > 0.95


def test_a_text_may_mix_all_languages():
    five, one = np.tile(np.arange(5), 20), np.zeros(30, int)
    likely = np.where(np.arange(5) == np.concatenate([five, one])[:, None], 1, 1e-6).astype(np.float32)
    found = language_mixture.mixtures(likely, np.array([0, 100, 130]))
    assert found == pytest.approx(np.array([[0.2] * 5, [1, 0, 0, 0, 0]]), abs=1e-3)


def test_languages_of_texts_without_letters(odd):
    found = {r.doc_id: r.lang_pred for r in language_mixture.identified(odd).collect()}
    assert found[0] == found[1] == found[2] == "und" and found[4] == "en"


def test_empty_tables(spark, odd, tmp_path):
    none, pages = odd.limit(0), spark.createDataFrame([], "page_id long, url string, html string")
    labels, items = spark.createDataFrame([], "doc_id long, quality int"), spark.createDataFrame([], "item_id long, text string")
    token_files.write_token_files(none, tokenizer("byte_bpe_50k.json"), str(tmp_path / "t"))
    warc.write_warc(pages, str(tmp_path / "w"))
    for rows in (ngram_join.near_duplicates(none), token_counts.token_counts(none, tokenizer("word_bpe_49k.json")), token_files.read_token_files(spark, str(tmp_path / "t")),
                 piece_transducer.encode(none, tokenizer("piece_bpe_32k.model")), warc.read_pages(spark, str(tmp_path / "w")), wrapper.main_text(pages), decontaminate.leaks(none, items),
                 decontaminate.leaks(odd, items), quality_rules.judged(none), quality_classifier.scored(none, labels), language_mixture.identified(none)):
        assert rows.count() == 0
    assert quality_classifier.scored(odd, labels).count() == len(ODD_TEXTS)


def test_pipeline_keeps_columns_and_drops_what_it_rejects(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, sf0001).columns == ["doc_id", "n_tokens", "ids", "restored"]


def test_articles_inside_marked_elements_are_kept(spark):
    article = "<article><h1>Head {0}</h1><p>First part of {0}</p><p>Second part of {0}</p></article>"
    wrapped = ['<body class="single-post has-sidebar">{}</body>', '<body><svg class="icon"/>{}</body>', "<body><form>{}</form></body>",
               '<body><div class="share-prices">{}</div></body>', '<body><div class="page-header">{}</div><div class="ad">Buy</div></body>']
    rows = spark.createDataFrame([(i, f"http://h{i}/", w.format(article.format(i)), 1, 2) for i, w in enumerate(wrapped)],
                                 "page_id long, url string, html string, host int, layout int")
    assert {r.page_id: r.text for r in wrapper.main_text(rows).collect()} == {i: f"Head {i}\n\nFirst part of {i}\n\nSecond part of {i}" for i in range(len(wrapped))}


def texts_in_common(a, b) -> int:
    """Most equal texts that a matching of two trees can pair, keeping tags, order and levels, by trying all pairs of children."""
    if a.tag != b.tag:
        return 0
    best = np.zeros((len(a.children) + 1, len(b.children) + 1), int)
    for i, x in enumerate(a.children):
        for j, y in enumerate(b.children):
            best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], best[i, j] + texts_in_common(x, y))
    return int(not a.tag and a.hash == b.hash) + int(best[-1, -1])


def test_alignment_pairs_as_many_texts_as_full_matching():
    rng = random.Random(4)
    tree = lambda page: wrapper.Tree.build(*wrapper.flat(wrapper.parse(page))[:3])
    block = lambda: rng.choice(["<p>{}</p>", "<div><p>{}</p></div>", "<ul><li>{}</li></ul>"]).format(rng.randrange(10**9))
    some = lambda: "".join(block() for _ in range(rng.randrange(6)))
    for _ in range(200):
        site = [f"<div><b>Site</b> {i}</div>" for i in range(3)]
        one, other = (tree(f"<body>{site[0]}{some()}<section>{some()}{site[1]}{some()}</section>{some()}{site[2]}</body>") for _ in range(2))
        kept = [i for i in wrapper.align(one, other) if i >= 0]
        assert kept == sorted(kept) and len(kept) == texts_in_common(one, other) == 3


def test_tiny_items_are_leaks_as_whole_words(spark):
    items = [(1, "Blue Whale."), (2, "42"), (3, "é x"), (4, "blue")]
    texts = ["it was a blue\nwhale. Yes", "the answer is 42!", "421 or 142", "é x", "aé x", "BLUE", "bluebell", None]
    rows = decontaminate.leaks(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, item_id string"),
                               spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in rows.collect()} == {(0, 1), (0, 4), (1, 2), (3, 3), (5, 4)}


def test_repeated_characters_take_little_memory():
    import resource
    import time

    rule = "| a | b |\n" + "-" * 100 + "\nsome more text below the rule, and then the end of this item"
    index, words = decontaminate.WindowIndex([(1, rule), (2, "=-" * 60)]), "plain words here "
    text = (words + "-" * 1_000_000 + words + "=-" * 200_000 + words + " " * 300_000 + rule + words).encode()
    before, began = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss, time.time()
    found = index.search(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert {index.items[w] for _, w in found} == {1, 2} and len(found) == len(index.windows)
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 300_000 and time.time() - began < 30
