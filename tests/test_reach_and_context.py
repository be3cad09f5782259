"""Topic reach, sentiment shifts and scoring in context against plain Python."""

import collections
import datetime as dt
import math
import statistics

import pytest
import regex

from plume.functions.text import hashtags
from plume.plans import sentiment
from plume.tables import read_table
from tests.brute import weights_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root, odd):
    return odd if request.param == "odd" else f"{data_root}/{request.param}"


def in_context(text, weights, strong):
    ends = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
    pieces = [p for p in (x.strip(ends) for x in regex.split(r"[\t-\r\x1C-\x1F\x85\p{Z}]+", text)) if p]
    words = [p.lower() for p in pieces]
    negates = [w in ("not", "no", "never") or w.endswith("n't") for w in words]
    mixed = any(regex.search(r"\p{Ll}", p) for p in pieces)
    total = 0.0
    for i, (piece, word) in enumerate(zip(pieces, words, strict=True)):
        w = round(weights.get(word, 0.0), 9)
        if negates[i] or word in strong or not w:
            continue
        near = range(max(0, i - 3), i)
        strength = 4 * abs(w) + 0.733 * (mixed and not regex.search(r"\p{Ll}", piece))
        strength += 0.293 * sum(words[j] in strong and not negates[j] for j in near)
        total += math.copysign(strength, w) * (-0.74) ** sum(negates[j] for j in near)
    total = round(total, 9)
    total += (total > 0) * 0.292 * min(4, text.count("!")) - (total < 0) * 0.292 * min(4, text.count("!"))
    return total / math.sqrt(total * total + 15)


def test_scores_in_context(spark, data):
    lexicon = read_table(spark, data, "polarity_lexicon").collect()
    weights = weights_table([tuple(r) for r in lexicon])
    strong = {r.term.strip().lower() for r in lexicon if r.pos == "r" and (r.intensity or 0) > 1}
    posts = [r for r in read_table(spark, data, "tweets").collect() if r.tweet_id is not None and r.tweet_text is not None]
    want = sorted((r.tweet_id, in_context(r.tweet_text, weights, strong)) for r in posts)
    rows = sorted(tuple(r) for r in sentiment.score_posts_in_context(spark, data).collect())
    assert [r[0] for r in rows] == [w[0] for w in want]
    assert [r[1] for r in rows] == pytest.approx([w[1] for w in want], abs=1e-8)
    assert all(s == ("positive" if c >= 0.05 else "negative" if c <= -0.05 else "neutral") for _, c, s in rows)
