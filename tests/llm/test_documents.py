"""Encoding, packing, archives, chat windows and classifiers on small made-up rows."""

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm import (bpe_lexicon, chat_windows, language_parsing, neighbour_quality, toxicity_network,
                           vector_packing, web_archive)
from shelfwise.llm.bpe import Bpe
from shelfwise.session import new_run_folder

ODD = ["", " ", "a  b ", " don't 'sword ''s\n\n x", "x" * 500, "Σας ΟΔΟΣ", "½ 12345 ²", "a b　 c", "😀é é",
       "<|endoftext|>a<|endoftext|>", "中文 字", "\x1c\x85 \r\n", "The THE the, the."]


def _tokenizer(name):
    return vector_packing.read_tokenizer(None, name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    chosen = random.Random(4)
    texts = ODD + ["".join(chosen.choice(list("ab THE'sre.,!12 \n\té")) for _ in range(60)) for _ in range(300)]
    bpe = Bpe(_tokenizer(name))
    ids, ends = bpe.encode(texts)
    for k, text in enumerate(texts):
        assert ids[ends[k]:ends[k + 1]].tolist() == bpe.library.encode(text, add_special_tokens=False).ids, text


def test_lexicon_gives_ids_of_its_words_only():
    bpe = Bpe(_tokenizer("word_bpe_49k.json"))
    words = ["tap", "taps", "top", "tops", "straße", "a"]
    lexicon = bpe_lexicon.Lexicon(np.frombuffer(bpe_lexicon.compile_lexicon(words, bpe), dtype="<i4"))
    asked = [w.encode() for w in [*words, "ta", "tapsy", "b"]]
    lengths = np.array([len(w) for w in asked])
    known, ids, sizes = lexicon(np.frombuffer(b"".join(asked), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths)
    assert known.tolist() == [True] * 6 + [False] * 3
    want = [bpe.library.encode(w, add_special_tokens=False).ids for w in words]
    assert ids.tolist() == sum(want, []) and sizes.tolist() == [len(w) for w in want]
    edges, _ = bpe_lexicon.compile_words(sorted([b"tap", b"taps", b"top", b"tops"]))
    assert len(edges) == 5  # equal endings share their states


def test_encode_and_decode_documents(spark):
    rows = [(k, t) for k, t in enumerate([*ODD, None, "the top of the top"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    text = _tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(text)
    got = bpe_lexicon.encode_documents(docs, text, bpe_lexicon.build_lexicon(spark, docs, text)).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = library.encode(rows[row.doc_id][1] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_keeps_every_token_within_limits(spark):
    rows = [(k, "some words " * (k * k % 900)) for k in range(60)] + [(60, None), (60, None), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    text = _tokenizer("byte_bpe_50k.json")
    limits = vector_packing.Limits(tokens=256, segments=3, losses=250, waiting=16)
    library = Tokenizer.from_str(text)
    pieces = vector_packing.pack_documents(docs, text, limits=limits).toPandas()
    for doc_id, content in rows[:60]:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4").tolist()
        assert ids == library.encode(content, add_special_tokens=False).ids + [1]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert len(sequence) <= 3 and sequence.length.sum() <= 256 and (sequence.length - 1).sum() <= 250
    assert vector_packing.pack_documents(docs.limit(0), text).count() == 0


@pytest.mark.parametrize("words", [1, 5, 10, 20, 60])
def test_short_documents_are_packed_with_little_padding(spark, words):
    docs = spark.range(3000).selectExpr("id AS doc_id", f"repeat('word ', {words}) AS text").coalesce(1)
    pieces = vector_packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json")).toPandas()
    assert pieces.groupby("doc_id").length.sum().tolist() == pieces.drop_duplicates("doc_id").doc_tokens.tolist()
    whole = pieces.groupby("sequence_id").agg(tokens=("length", "sum"), segments=("length", "size"))
    padded = whole.tokens.where(whole.tokens & (whole.tokens - 1) == 0, 2048)
    assert whole.segments.max() <= 64 and whole.tokens.sum() > 0.95 * padded.sum()


def test_packing_counts_only_tokens_that_bear_loss(spark):
    # Every text is a long prompt without loss and a short answer.
    prompt, answer = "some words " * 20, "an answer of seven words it is"
    spans = [{"start": len(prompt), "end": len(prompt + answer)}]
    docs = spark.createDataFrame([(k, prompt + answer, spans) for k in range(40)] + [(40, "words " * 300, None)],
                                 "doc_id long, text string, loss array<struct<start:int,end:int>>").coalesce(1)
    text = _tokenizer("byte_bpe_50k.json")
    limits = vector_packing.Limits(tokens=256, losses=20)
    pieces = vector_packing.pack_documents(docs, text, limits=limits, loss_col="loss").toPandas()
    library = Tokenizer.from_str(text)
    unlearned = len(library.encode(prompt.rstrip(), add_special_tokens=False).ids)
    assert pieces.length.sum() == pieces.drop_duplicates("doc_id").doc_tokens.sum()
    masked = pieces.doc_id < 40
    first = np.where(masked, np.maximum(pieces.start + 1, unlearned), pieces.start + 1)
    pieces["losses"] = np.maximum(pieces.start + pieces.length - first, 0)
    whole = pieces.groupby("sequence_id")[["length", "losses"]].sum()
    assert whole.losses.max() <= 20 and whole.length.max() <= 256
    assert pieces[masked].length.max() > 21  # counting every token would cut texts at 21


def test_archive_round_trip(spark):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é" * 10, "\r\n\r\nx", "b" * 3_000_000, "<p>a</p>"]
    rows = [(k, "http://e.example/\r\nx" if k % 2 else None, h) for k, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = web_archive.write_archive(pages, new_run_folder(spark, "test-archive"))
    got = {r.page_id: r for r in web_archive.read_archive(index).collect()}
    assert len(got) == len(rows)
    for page_id, _, text in rows:
        payload, row = (text or "").encode(), got[page_id]
        first = min(k for k, _, t in rows if (t or "") == (text or ""))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_bytes == len(payload)
        assert (row.record_type, row.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert row.payload == (payload if first == page_id else None)


def test_chat_windows_round_trip(spark):
    # Turns made up for the test; some hold control strings and escapes.
    says = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>x\n", "\\. \\\\ \\n", "", None, "plain " * 90, "short"]
    rows = [(1, 0, "system", "Be brief.")] + [(1, k + 1, ("user", "assistant")[k % 2], says[k % 7]) for k in range(40)]
    rows[20] = (1, 20, "user", "word " * 700)
    rows += [(2, 0, "assistant", "only"), (3, 0, "system", "alone"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    budget = chat_windows.Budget(tokens=600, history=150)
    windows = chat_windows.chat_windows(turns, _tokenizer("byte_bpe_50k.json"), budget)
    found = [w for w in windows.orderBy("window").collect() if w.conv_id == 1]
    back = [t for w in found for t in chat_windows.parse_window(w.text, w.repeated)]
    assert back == [(r, t or "") for c, _, r, t in rows if c == 1]
    assert all(chat_windows.parse_window(w.text)[0] == ("system", "Be brief.") for w in found)
    assert all(w.tokens <= 600 or w.turns == 1 for w in found) and any(w.repeated > 1 for w in found)
    digests = {r.conv_id: r for r in chat_windows.window_digests(windows).collect()}
    learned = "".join(t or "" for c, _, r, t in rows if c == 1 and r == "assistant")
    assert digests[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert digests[1].loss_chars == len(learned) and {k: d.n_turns for k, d in digests.items()} == {1: 41, 2: 1, 3: 1, None: 1}


def test_history_is_cut_to_what_fits_beside_a_long_turn():
    tokens, budget = np.array([400, 60, 50, 40, 520, 10]), chat_windows.Budget(tokens=600, history=150)
    assert list(chat_windows.spans(tokens, 0, 0, budget)) == [(0, 0, 4), (3, 4, 6)]
    assert list(chat_windows.spans(tokens, 0, 90, budget)) == [(0, 0, 3), (1, 3, 4), (4, 4, 5), (5, 5, 6)]


def test_rows_without_an_id_leave_room_for_every_language(spark):
    # Made-up documents: most of the first language have no id, and one id of it repeats.
    rows = [(None if k % 2 else 5, f"aa{k} " * 9, "a") for k in range(3000)] + [(k, f"bb{k} " * 9, "b") for k in range(90)]
    samples = language_parsing.language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                                most_docs=40, most_chars=4000)
    assert "b" in samples and "bb" in samples["b"] and "aa" not in samples["b"]


@pytest.mark.parametrize("words", [400, 900])
def test_long_system_turn_is_in_every_window(spark, words):
    # Turns made up for the test; the system turn takes over half the budget, or more than all of it.
    said = [("system", "rule " * words)] + [(("user", "assistant")[k % 2], f"{k} " + "word " * 60) for k in range(12)]
    turns = spark.createDataFrame([(1, k, *t) for k, t in enumerate(said)],
                                  "conv_id long, turn long, role string, text string")
    budget = chat_windows.Budget(tokens=600, history=150)
    found = chat_windows.chat_windows(turns, _tokenizer("byte_bpe_50k.json"), budget).orderBy("window").collect()
    assert len(found) > 2 and all(chat_windows.parse_window(w.text)[0] == said[0] for w in found)
    assert [t for w in found for t in chat_windows.parse_window(w.text, w.repeated)] == said
    assert all(w.tokens <= 600 or len(chat_windows.parse_window(w.text)) == 2 for w in found)


def test_phrases_equal_a_plain_parse():
    samples = {"a": "the cat sat on the mat", "b": "der hund und die katze"}
    parser = language_parsing.Parser(samples)
    data = np.frombuffer(b"the hund sat und", dtype=np.uint8)
    for k, sample in enumerate(samples.values()):
        count, at, text = 0, 0, "the hund sat und"
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at:at + size + 1] in sample:
                size += 1
            count, at = count + 1, at + size
        assert parser.phrases(data, np.array([0, len(data)]))[0, k] == count


def test_language_and_quality_and_toxicity_on_held_out_documents(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(medium, "labels.parquet"))
    found = language_parsing.run_identify_language(spark, medium).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    for run, label, least in ((neighbour_quality.run_score_quality, "quality", 0.95),
                              (toxicity_network.run_score_toxicity, "toxic", 0.93)):
        right = run(spark, medium).join(labels, "doc_id").where("held_out")
        assert right.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > least


def test_without_language_labels_all_documents_stay(spark, medium):
    docs = spark.createDataFrame([(k, f"some text {k}", None) for k in range(20)], "doc_id long, text string, lang string")
    assert corpus_pipeline.known_language(spark, docs, medium).count() == 20


def test_only_documents_in_a_learned_language_stay(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    foreign = ["Příliš žluťoučký kůň úpěl ďábelské ódy a potom odešel domů. " * 3, "これは日本語の文章です。" * 5,
               "Dit is een tekst in het Nederlands over het weer van vandaag. " * 4]
    added = spark.createDataFrame([(-1 - k, t) for k, t in enumerate(foreign)], "doc_id long, text string")
    kept = corpus_pipeline.known_language(spark, docs.unionByName(added, allowMissingColumns=True), medium)
    with_letters = docs.where(F.col("text").rlike(r"\p{L}"))
    assert kept.where("doc_id < 0").count() == 0 and kept.count() == with_letters.count()


def test_classifiers_take_odd_and_unlabelled_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (3, "12 !", None), (4, "abc", "en")],
                                 "doc_id long, text string, lang string")
    empty = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = language_parsing.identify_language(docs, language_parsing.language_samples(docs))
    assert [r.lang_pred for r in found.orderBy(F.col("text")).collect()][:3] == ["und"] * 3
    quality = neighbour_quality.score_quality(docs, neighbour_quality.fit_quality(docs, empty))
    toxic = toxicity_network.score_toxicity(docs, toxicity_network.fit_toxicity(docs, empty))
    for scored in (quality, toxic):
        assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == 4


def test_network_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = toxicity_network.Network()
    net.weights = {k: w.astype(np.float64) for k, w in net.weights.items()}
    chars, evidence = rng.standard_normal((20, 6)), rng.standard_normal((20, 3))
    which = np.where(np.arange(7) < rng.integers(2, 8, 5)[:, None], rng.integers(0, 20, (5, 7)), -1)
    labels = np.array([0, 1, 0, 1, 1])

    def loss():
        p = 1 / (1 + np.exp(-net.forward(net.gates(chars, evidence), which)))
        return -np.mean(np.log(np.where(labels, p, 1 - p)))

    grads, _ = net.gradients(chars, evidence, which, labels, np.ones(5))
    for name, grad in grads.items():
        at = tuple(rng.integers(0, s) for s in grad.shape)
        kept = net.weights[name][at]
        sides = []
        for step in (0.01, -0.01):
            net.weights[name][at] = kept + step
            sides.append(loss())
        net.weights[name][at] = kept
        assert abs((sides[0] - sides[1]) / 0.02 - grad[at]) < 1e-3, name


def test_documents_are_scored_whole():
    calm, rude = ["good words here " * 3] * 20, ["good awful words here " * 3] * 20
    model = toxicity_network.train_toxicity(calm + rude, np.repeat([0, 1], 20))
    late = "good words here " * 2000 + "awful"
    scores = model.score(pa.array([late, "good words here " * 2000, None]))
    assert scores[0] > 0.7 > scores[1]
