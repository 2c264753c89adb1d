import re

import numpy as np
import pytest

from rill.llm.html_text import main_text
from rill.llm.licences import NAMES, NOTICES, SuffixAutomaton, words_of
from rill.llm.private_data import (
    _ALLOWED, KINDS, _tagged_spans, find_spans, mask, passes_luhn, pattern_spans, secret_spans, train_tagger,
)
from rill.llm.quality import binomial_below, measure_texts, strictest_cutoff
from rill.llm.tagger import Tagger
from rill.llm.words import SPACED, shingles, split_words


def random_texts(symbols, n, size, seed=1):
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list(symbols), size)) for _ in range(n)]


def test_shingles_are_equal_only_for_equal_words():
    texts = ["a b c d e f", "x A B c D e", "a b", "", "a\x0bb", "é b c d e"]
    block = split_words([t.encode() for t in texts], SPACED)
    hashes, counts = shingles(block.hashes(), block.first, 5, whole=True)
    assert counts.tolist() == [2, 2, 1, 0, 1, 1]
    assert hashes[0] == hashes[3] and hashes[4] == hashes[5] and len(set(hashes.tolist())) == 5


def test_licence_places_equal_a_plain_search():
    automaton = SuffixAutomaton(NOTICES, NAMES)
    rng = np.random.default_rng(2)
    pool = [*"gnu general public license apache cc by mit the under".split(), "zebra"]
    for _ in range(300):
        words = [w.encode() for w in rng.choice(pool, 40)]
        expected = sorted((i, label) for name, label in NAMES.items() for i in range(40) if words[i : i + len(name.split())] == name.encode().split())
        assert sorted((i, label) for label, i in automaton.scan(words)[0]) == expected


def test_licence_spans_survive_changed_words():
    automaton = SuffixAutomaton(NOTICES, NAMES)
    words = words_of(b"Note: " + NOTICES[6][1].encode().replace(b"with or without", b"WITH and without") + b" etc")
    (label, start, end, covered), *_ = automaton.spans(automaton.scan(words)[1])
    assert (label, start, end) == ("bsd", 1, len(words) - 1) and 0.7 < covered < 1


def test_quality_measures_equal_a_plain_count():
    for text in [*random_texts("ab #\n", 200, 40), "a b c a b c", "", " \n", "é é é é"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        expected = [len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated), len(lines)]
        assert measure_texts([text.encode()])[0].tolist() == expected


def test_cutoffs_are_proven_by_the_exact_bound():
    assert binomial_below(1, 3, 0.5) == pytest.approx(0.5)
    assert strictest_cutoff([0, 0, 0], 100, 0.01, 0.05) is None  # 100 documents cannot prove 1 %
    assert strictest_cutoff([400, 5, 0], 1000, 0.02, 0.05) == 1


def brute_spans(text):
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    spans = []
    for kind, pattern in enumerate(patterns):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in match[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and passes_luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                spans.append((match.start(), kind, match.end()))
    return sorted(spans)


def test_patterns_equal_a_plain_search():
    for text in random_texts("a17@.-+ (0_", 3000, 40) + random_texts("0123456789 -+", 3000, 40):
        assert pattern_spans(text) == brute_spans(text)


def test_tagger_gradients_equal_differences():
    rng = np.random.default_rng(1)
    tagger = Tagger.new(10, 3, _ALLOWED, 0)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    x, y = rng.integers(0, 10, (4, 7)), np.zeros((4, 7), int)
    y[0, 2:4] = 1, 2
    _, grads = tagger.gradients(x, y)
    for name, weight in tagger.weights.items():
        at = (0, 1) if name == "next" else tuple(rng.integers(0, n) for n in weight.shape)
        value, losses = weight[at], []
        for step in (1e-2, -1e-2):
            weight[at] = value + step
            losses.append(tagger.gradients(x, y)[0])
        weight[at] = value
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(grads[name][at], abs=2e-3)


def test_tagger_finds_forms_that_the_patterns_miss():
    # Made-up numbers and addresses.
    rng = np.random.default_rng(3)
    number = lambda: f"({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"
    windows = [f"please call the office at +1 {number()} about it"[rng.integers(0, 12) :] for _ in range(1500)]
    windows += [f"lot {rng.integers(10, 99999)} of the sale in {rng.integers(1900, 2030)} went well" for _ in range(1500)]
    tagger = train_tagger(windows)
    texts = [f"please call the office at {number()} about it" for _ in range(50)] + ["lot 5512 of the sale in 1987 went well"] * 5
    base, every = find_spans(texts, tagger)
    found = [len(spans) for spans in every]
    assert not any(base) and sum(found[:50]) >= 40 and not any(found[50:])


def test_masks_cover_overlapping_spans():
    text = "mail a@b.cd or 10.0.0.1 now"
    assert mask(text, pattern_spans(text)) == "mail <email> or <ip> now" and KINDS[0] == "email"


PAGE = """<!doctype html><title>No</title><script>if (a < b) "</p>"</script><nav><a href="/x">Menu</a></nav>
<div class='cookie-notice'>We use cookies</div><article><h1>Head &amp; tail</h1><p>One <b>two</b>three.<br>Four
 five<aside>Side</aside><ul><li>six</ul><!-- > hidden --><p title="a > b">seven</article><section id=comments>Nice!</section><footer>End"""


def test_main_text_is_the_article():
    assert main_text(PAGE) == "Head & tail One twothree. Four five six seven"
    assert main_text("") == main_text("<nav>x</nav>") == ""


def test_main_text_without_an_article_follows_density():
    body = "<p>" + "Long sentences make the body. " * 5 + "</p>"
    assert main_text(f"<p>Log in</p><hr><p>Help</p><p>FAQ</p><p>Top</p>{body * 2}<p>End.</p>").startswith("FAQ Top Long")


def test_layout_names_do_not_hide_the_article():
    article = "<article><div class='entry-header'><h1>Head</h1></div><p>Body</article>"
    for name in ("layout with-sidebar", "no-sidebar", "page has-header", "sidebar layout"):
        assert main_text(f"<div class='{name}'>{article}</div><p>End") == "Head Body"
    assert main_text("<form class=menu><main><p>Body</main></form>") == "Body"
    assert main_text(f"{article}<div id=comments><article>Nice!</article></div>") == "Head Body"
    assert main_text("<p>Body</p><div id=comments><article>A longer comment</article></div>") == "Body"


def test_short_blocks_beside_boilerplate_are_kept():
    body, menu = "<p>" + "Long sentences make the body. " * 5 + "</p>", "<ul class=share><li>A<li>B<li>C<li>D</ul>"
    text = main_text(f"<h1>Title</h1>{menu}{body}{menu}<p>The end.</p>")
    assert text.startswith("Title Long") and text.endswith("body. The end.")
    assert main_text(f"<p>Help</p><h1>Title</h1><p>By A</p><p>Monday</p>{body}").startswith("Title By A Monday Long")


def test_very_long_numbers():
    # Made up for the test: parts of more digits than Python converts at once.
    zeros = "0" * 5000
    assert pattern_spans(f"{zeros}1.2.3.4") == [(0, 1, 5007)]
    assert pattern_spans(f"{zeros}.{zeros}.0.0") == [(0, 1, 10_005)]
    assert pattern_spans(f"{zeros}256.2.3.4") == pattern_spans("9" * 5000 + ".2.3.4") == []


def test_licence_variants_are_told_apart():
    automaton = SuffixAutomaton(NOTICES, NAMES)
    cases = {"Text: CC BY-NC 4.0.": ["cc-by-nc"], "cc by-nc-sa": ["cc-by-nc-sa"], "CC BY 4.0": [], "cc by cc by nc": ["cc-by-nc"],
             "under the terms of the GNU Lesser General Public License v3": ["lgpl"], "a mile by nc": [],
             "licensed under a Creative Commons Attribution-ShareAlike licence": ["cc-by-sa"]}
    for text, labels in cases.items():
        assert sorted({label for label, *_ in automaton.spans(automaton.scan(words_of(text.encode()))[1])}) == labels, text


def test_secrets_are_values_of_telling_names():
    # Made up for the test.
    value = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    assert secret_spans(f'set token = "{value}" here') == [(13, 4, 53)]
    assert mask(f"password: {value}", secret_spans(f"password: {value}")) == "password: <secret>"
    for text in ("token = short1", "token = " + "a" * 40, "token = " + "1" * 40, "tokens were handed out in 1987 to all", value):
        assert secret_spans(text) == []


def test_spans_go_on_across_windows():
    tags = np.zeros(64, np.int8)
    first, second = tags.copy(), tags.copy()
    first[20:] = 2 * 4 + 2
    first[20] = 2 * 4 + 1
    second[:40] = 2 * 4 + 2
    second[0] = 2 * 4 + 1
    assert _tagged_spans([(100, 164, first), (132, 196, second), (164, 228, None)]) == [(120, 4, 172)]
