"""The per-text parts of the corpus operators, against plain statements of what they compute."""

from __future__ import annotations

import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logtide.llm import language, packing, privacy, quality, segmentations, simhash, toxicity
from logtide.llm.components import forest
from logtide.llm.html_text import main_text

# all texts here are made up for the tests
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in double) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


PARTS = ["a", "b.", "@", "@c.d", "_", "1", "22", ".", "-", " ", "+", "300", "4111 1111 1111 1111", "(", "+1 "]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_identifiers_equal_the_plain_patterns(text):
    want = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if _valid(k, m[0])]
    assert privacy.identifiers(text) == want


def test_hidden_spans_merge_and_keep_the_rest():
    text = "write to a.b@example.com or +1 555 010 9999 today"
    spans = [{"kind": k, "start": s, "end": e} for k, s, e in privacy.identifiers(text)]
    assert privacy.hide(text, spans) == "write to [EMAIL] or [PHONE] today"
    assert privacy.hide("abcdef", [{"kind": "ip", "start": 1, "end": 4}, {"kind": "card", "start": 2, "end": 5}]) == "a[IP]f"


@needs_tokenizers
def test_token_ids_equal_the_reference_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = ["", " ", "a  b", "it's 12 é\n\n x ", "<|endoftext|> a", "x　y 日本", "a b\tc", " lead"]
    texts += ["one<|endoftext|>two  <|endoftext|>", "a" + " " * 1_200_000 + "b"]
    encoder = packing._Encoder(path)
    for text, want in zip(texts, plain.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want.ids


@pytest.mark.parametrize("seed", range(4))
def test_planned_sequences_use_up_the_histogram(seed):
    rng = np.random.default_rng(seed)
    lengths = [rng.integers(1, 2049, 5000), rng.integers(900, 2049, 500), np.full(70, 700), np.zeros(0, int)][seed]
    histogram = np.bincount(lengths, minlength=2049)
    plan, used = packing.plan_sequences(histogram), np.zeros(2049, int)
    for chosen, times in plan:
        assert sum(chosen) <= 2048 and times > 0
        np.add.at(used, list(chosen), times)
    assert (used == histogram).all()
    if seed == 0:  # nearly full: within one sequence in a hundred of the total length
        assert sum(times for _, times in plan) <= 1.01 * lengths.sum() / 2048 + 1


def test_simhash_bits_by_hand():
    import xxhash

    text = "A b\tc d  b c d"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    got = simhash.fingerprints([text, "", " \n", "one two"], 3).view(np.uint64).tolist()
    assert got == [want, 0, 0, xxhash.xxh64_intdigest("one two", 42)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
def test_forest_keeps_components(links):
    a, b = np.array([x for x, _ in links], np.int64), np.array([y for _, y in links], np.int64)
    root = {n: n for pair in links for n in pair}
    for _ in links:
        for x, y in links:
            root[x] = root[y] = min(root[x], root[y])
    nodes, least = forest(a, b)
    assert dict(zip(nodes.tolist(), least.tolist(), strict=True)) == {n: r for n, r in root.items() if n != r}


@needs_tokenizers
def test_segmentations_are_distinct_exact_and_drawn_without_replacement():
    lattices = segmentations.Lattices(segmentations.Vocabulary(os.path.join(TOKENIZERS, "piece_bpe_32k.model")))
    texts = ["the cat", "a  b", "x\ny", "日本語 😀", "", " lead", "é" * 300]
    seeds = np.arange(len(texts), dtype=np.uint64) * np.uint64(977)
    for text, found in zip(texts, segmentations.sample(lattices, texts, seeds, 3), strict=True):
        assert all(lattices.vocabulary.decode(ids.tolist()) == text for ids, _, _ in found if text)
        assert len({tuple(ids) for ids, _, _ in found}) == len(found)
    again = segmentations.sample(lattices, texts[:2], seeds[:2], 3)
    first = segmentations.sample(lattices, texts, seeds, 3)
    assert [[tuple(x[0]) for x in own] for own in again] == [[tuple(x[0]) for x in own] for own in first[:2]]
    rng, count, chance = np.random.default_rng(0), Counter(), {}
    for _ in range(20):
        for found in segmentations.sample(lattices, ["on top"] * 250, rng.integers(0, 2**62, 250).astype(np.uint64), 1):
            count[tuple(found[0][0])] += 1
            chance[tuple(found[0][0])] = math.exp(found[0][1])
    for ids, p in chance.items():
        assert abs(count[ids] / 5000 - p) < 5 * math.sqrt(p / 5000) + 1e-3


@needs_tokenizers
def test_lattices_of_many_words_take_little_memory_and_change_no_sample():
    lattices = segmentations.Lattices(segmentations.Vocabulary(os.path.join(TOKENIZERS, "piece_bpe_32k.model")))
    letters = np.random.default_rng(0).choice(list("etaoinshrdlu"), (40000, 9))
    text = " ".join("".join(word) for word in letters)  # made-up words
    texts, seeds = ["on top", text, "日本語 the cat"], np.arange(3, dtype=np.uint64)
    together = segmentations.sample(lattices, texts, seeds, 2)
    for i, found in enumerate(together):
        alone = segmentations.sample(lattices, texts[i : i + 1], seeds[i : i + 1], 2)[0]
        assert [(ids.tolist(), *scores) for ids, *scores in alone] == [(ids.tolist(), *scores) for ids, *scores in found]
        assert all(lattices.vocabulary.decode(ids.tolist()) == texts[i] for ids, _, _ in found)
    assert [len(found) for found in segmentations.sample(lattices, ["", ""], seeds[:2], 2)] == [1, 1]
    words = pa.array([" " + "".join(word) for word in letters], pa.large_string())
    lattices.lay(words)
    tracemalloc.start()
    try:
        lattices.lay(words)
        assert tracemalloc.get_traced_memory()[1] < 40e6  # about 100 bytes a letter
    finally:
        tracemalloc.stop()


def test_classifiers_learn_made_up_texts():
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(200)])
    plain = [" ".join(rng.choice(words, 40)) for _ in range(400)]
    rude = [text + " blockhead " + text[:20] if i % 3 == 0 else text for i, text in enumerate(plain)]
    model = toxicity.train(rude[:300], [int(i % 3 == 0) for i in range(300)])
    scores = model.score([*rude[300:], ""])
    assert ((scores[:-1] >= 0.5) == [i % 3 == 0 for i in range(300, 400)]).mean() > 0.95 and 0 <= scores[-1] <= 1
    junk = [" ".join([text.split()[0]] * 40) if i % 3 == 0 else text for i, text in enumerate(plain)]
    model = quality.train(junk[:300], [int(i % 3 != 0) for i in range(300)])
    scores = model.score([*junk[300:], ""])
    assert ((scores[:-1] < 0.5) == [i % 3 == 0 for i in range(300, 400)]).mean() > 0.95 and 0 <= scores[-1] <= 1


def test_languages_by_their_letters():
    texts = {"xx": ["abba baba abab bab"] * 5, "yy": ["cddc dcdc cdcd dcd"] * 5}
    counted = [np.unique(language.ngram_keys(own)[0], return_counts=True) for own in texts.values()]
    model = language.fit(list(texts), [c[0] for c in counted], [c[1] for c in counted])
    names, scores, strange = model.identify(["Baba, abba!", "dcd 12", "12 !?", "", "日本"])
    assert names[:4] == ["xx", "yy", "und", "und"] and ((scores >= 0) & (scores <= 1)).all()
    assert strange.tolist()[2:] == [True, True, True]
    # probabilities of all next letters after a context add up to one, unseen letters included
    keys = np.unique(np.concatenate([c[0] for c in counted]))
    own = keys[(keys >> np.uint64(16)) == (keys[-1] >> np.uint64(16))]
    assert np.exp(model.log_probabilities(own)).sum(0).max() <= 1 + 1e-6


def test_page_text():
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div id=cookie-notice>We use cookies</div>
    <div class=post><h2>Title &amp; more</h2><div class=entry><p>First long paragraph with <a href=x>a link</a>,
    and words.<p>Second &lt;b&gt; paragraph,<br>quite long too, with many words in it.</div></div>
    <div class=comments><p>nice post, really great, I agree with all of it, all of it</div><script>"</p>"</script>
    <footer>end</footer></body></html>"""
    assert main_text(page) == (
        "Title & more\n\nFirst long paragraph with a link, and words.\n\n"
        "Second <b> paragraph, quite long too, with many words in it."
    )
    assert [main_text(x) for x in ("", "<", "a < b", "<!-- x", "<script>x", "<div>" * 2000 + "deep")] == [
        "", "<", "a < b", "", "", "deep",
    ]


def test_only_the_hidden_attribute_hides():
    words = "with many words in it, and then some more of them"
    page = f"""<body><div data-hidden="false"><p title="a hidden place">One paragraph {words}, see
    <a href="/hidden-gems">these gems</a>.</p><p HIDDEN>not shown</p><p class=x hidden=''>nor this</p>
    <p data-x='id="menu"'>Another paragraph {words}.</p></div></body>"""
    assert main_text(page) == f"One paragraph {words}, see these gems.\n\nAnother paragraph {words}."


def test_a_form_around_the_page_is_no_furniture():
    words = "with many words in it, and then some more of them, so that it is long enough"
    search = "<form action=/find>Find <input name=q><button>Go</button></form>"
    body = f"<div class=top>{search}</div><div id=text><p>One paragraph {words}.</p><p>Another paragraph {words}.</p></div>"
    want = f"One paragraph {words}.\n\nAnother paragraph {words}."
    assert main_text(f"<body>{body}</body>") == want
    state = "<input type=hidden name=state value=x>" * 9
    assert main_text(f"<body><form id=form1>{state}<input name=q>{body}</form></body>") == want
    assert main_text("<body><form><input><input><article><p>Short.</p></article></form></body>") == "Short."
    assert main_text("<body><form>Name <input> Password <input><button>Log in</button></form></body>") == ""


def test_names_that_only_mention_furniture():
    words = "with many words in it, and then some more of them"
    links = "<a href=1>One more page</a> <a href=2>Another page of the site</a>"
    inside = (
        f'<h2 id="related-work">Related work</h2><section id="menu-design"><p>Menus {words}.</p></section>'
        f'<p class="social-science">People {words}.</p><div class="table-header">Year and place</div>'
    )
    want = f"Related work\n\nMenus {words}.\n\nPeople {words}.\n\nYear and place"
    for furniture in (
        f'<div class="site-menu">{links}</div>', f'<div id="my-menu-7">{links}</div>', '<div class="ad-slot">Buy this</div>',
        f'<section class="comments-list"><p>I agree {words}.</p></section>', f'<ul class="related_posts"><li>{links}</li></ul>',
        '<div class="cookie-notice">We use cookies</div>',
    ):
        assert main_text(f"<body><article>{inside}{furniture}</article></body>") == want
        assert main_text(f"<body>{furniture}<div class=text>{inside}</div></body>") == want


def test_a_text_does_not_move_the_languages_of_others():
    counted = [np.unique(language.ngram_keys([t])[0], return_counts=True) for t in ("abba baba abab bab", "cddc dcdc cdcd dcd")]
    model = language.fit(["xx", "yy"], [c[0] for c in counted], [c[1] for c in counted])
    assert model.identify(["ab\0ba\0", "dcd", "\0", "abba"])[0] == ["xx", "yy", "und", "xx"]
