"""Pages of many layouts, and texts that are very long or have no letters. All texts are made up."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from downfield.llm import language, main_text, packing
from downfield.llm.queries import packing_vocabulary

TOLD = ("The council voted on Monday to repair the old bridge, after years of delay and many complaints from people "
        "who live nearby.", "Work starts soon.",
        "It will last until the end of next summer, said the mayor, who thanked the engineers for their patience.")
STORY = "".join(f"<p>{t}</p>" for t in TOLD)
MENU = "<div><a href=a>Home</a> <a href=b>News</a></div>"


@pytest.fixture(scope="module")
def tree():
    return main_text.fit_blocks()


@pytest.mark.parametrize("page", [
    f"<body><form id=aspnetForm>{MENU}<article><h1>Bridge</h1>{STORY}</article></form>",
    f"<body><form id=aspnetForm>{MENU}<div><h1>Bridge</h1>{STORY}</div><div class=footer>All rights are ours</div></form>",
    f"<article><header class='entry-header'><h1>Bridge</h1></header><div class=entry-content>{STORY}</div></article>"
    "<div id=comments>I like this bridge very much and hope that it is done before the winter.</div>",
    f"<div class='side-by-side'><div class=x><h1>Bridge</h1>{STORY}</div></div>",
    f"<table><tr class=header><td><a href=a>Home</a><tr><td><h1>Bridge</h1>{STORY}</table>",
    f"<div><a href=a>Home</a></div><div><h2>Bridge</h2>{STORY}</div><div>Contact us</div>",
    f"{MENU}<div><h1>Bridge</h1>{STORY}<ul><li><a href=1>Ten best cakes</a></li><li><a href=2>New cinema opens"
    "</a></li><li><a href=3>Weather for you</a></li></ul></div>",
    f"<a href=a>Home</a> <a href=b>News</a><h2>Bridge</h2>{STORY}<p><a href=c>About us</a></p><p>Copyright</p>",
])
def test_article_is_found_in_common_layouts(tree, page):
    assert main_text.main_text(page, tree).split("\n") == ["Bridge", *TOLD]


def test_long_comments_are_not_the_article(tree):
    page = f"<div><h1>Bridge</h1><p>The bridge is open again.</p></div><div class=comments>{STORY * 5}</div>"
    assert main_text.main_text(page, tree) == "Bridge\nThe bridge is open again."


def test_extraction_time_grows_with_the_page_alone(tree):
    spent = []
    for n in (5_000, 40_000):
        start = time.process_time()
        main_text.main_text("<table>" + "<tr><td>word word<td>two" * n + "</b></i></table>", tree)
        spent.append(time.process_time() - start)
    assert spent[1] < 24 * spent[0]


def all_segmentations(model, word):
    total = np.zeros(len(model.languages))
    for cuts in itertools.product((False, True), repeat=len(word) - 1):
        places = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
        chance = np.ones(len(model.languages))
        for start, end in itertools.pairwise(places):
            unknown = len(model.pieces) + (end - start > 1)
            chance = chance * model.chances[model.pieces.get(word[start:end], unknown)]
        total += chance
    return np.log(total)


def test_word_scores_sum_over_all_segmentations(monkeypatch):
    rng = random.Random(9)
    pieces = ["a", "b", "ab", "ba", "aba", "bbbb"]
    chances = np.random.default_rng(1).random((8, 3)) / 8
    chances[-1] = 0.0
    words = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 11))) for _ in range(60)]
    expected = np.array([all_segmentations(language.PieceModel(pieces, ["x", "y", "z"], chances), w) for w in words])
    long = "".join(rng.choice("abc") for _ in range(700))
    found = []
    for limit in (10_000, 0):
        monkeypatch.setattr(language, "LONG_WORD", limit)
        scores = language.PieceModel(pieces, ["x", "y", "z"], chances).word_scores([*words, long])
        assert np.allclose(scores[:-1], expected)
        found.append(scores[-1])
    assert np.allclose(*found)


def test_texts_without_letters_and_one_endless_word(monkeypatch):
    model = language.PieceModel(["a", "b", "ab"], ["x", "y"], np.array([[.4, .1], [.1, .4], [.3, .3], [.2, .2], [0, 0]]))
    nothing, endless = model.text_scores(["½ ² Ⅷ 7 _ ?!", "ab" * 200_000 + " a b"])
    assert nothing is None and np.isfinite(endless).all()


def test_token_ids_do_not_depend_on_remembering_words_without_case():
    tokenizer, tokens = Tokenizer.from_str(packing_vocabulary()), packing.Tokens(packing_vocabulary())
    rng = random.Random(11)
    letters = [chr(c) for c in (*range(65, 91), *range(97, 123), *range(0xC0, 0x250))]
    marks = [chr(c) for c in range(0x300, 0x345)]
    texts = ["<|ENDOFTEXT|>", "<|endoftext|>", "a <|StartOfText|> B", "J̌ T̈ ǰ"]
    texts += ["".join(rng.choice(letters) + rng.choice([*marks, *[""] * 60, " "]) for _ in range(30)) for _ in range(1500)]
    for text, ids in zip(texts, tokens.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
