"""Finding a page's main text with a tree of binary variables, one for each block element.

Every block is content or not.  Its tag, its class names and the kind of text in it speak for
one or the other, and so does what its parent is.  Sum-product message passing, from the
leaves to the root and back, gives the exact probability of each block.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import defaultdict

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)>|[!?/][^>]*>)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr input meta link".split())
UNSEEN = frozenset("script style title textarea noscript template iframe svg select button object".split())
#: Without a closing tag, these hide the rest of the page; others hide nothing.
RAW = frozenset("script style title textarea".split())
#: An open element of the first kind ends where one of the second kind starts.
ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}


class Page:
    """``parents`` and ``names`` of the blocks, parents first, and ``pieces``: (block, text) in page order."""

    def __init__(self, source: str):
        self.parents, self.names, self.pieces = [-1], [["t:page"]], []
        self.words, self.linked, self.closed = [0], [0], [False]
        tags, stack, text, at, link, end = ["page"], [0], [], 0, False, len(source)

        def flush():
            joined = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if joined:
                self.pieces.append((stack[-1], joined))
                self.words[stack[-1]] += joined.count(" ") + 1
                self.closed[stack[-1]] |= joined[-1] in ".!?:;\"'”»…"

        while at < end:
            m = _TAG.search(source, at)
            if m is None:
                text.append(source[at:])
                break
            if m.start() > at:
                text.append(part := source[at : m.start()])
                if link:
                    self.linked[stack[-1]] += part.count(" ") + 1
            at, tag = m.end(), (m[2] or "").lower()
            if not tag:
                continue
            if tag in UNSEEN:
                if not m[1] and not m[3].endswith("/"):
                    # A button or list can't hold another one, so the next one to open shows that this one was left open.
                    opened = r"(?:<(?=[a-z])|(</))" if tag in ("button", "select") else "(</)"
                    close = re.compile(rf"{opened}{tag}\b[^>]*>", re.I).search(source, at)
                    at = close.end() if close and close[1] else end if tag in RAW else at
            elif tag in INLINE:
                link = not m[1] if tag == "a" else link
            elif tag in ("br", "hr"):
                text.append(" ")
            elif m[1]:
                if tag in (open_ := [tags[i] for i in stack[1:]]):
                    flush()
                    del stack[len(open_) - open_[::-1].index(tag) :]
            else:
                flush()
                top = tags[stack[-1]]
                if top == "p" or tag in ENDS_AT.get(top, ()):
                    stack.pop()
                    if tag == "tr" and tags[stack[-1]] == "tr":
                        stack.pop()
                self.parents.append(stack[-1])
                names = _WORD.findall(" ".join(_NAMES.findall(m[3])).lower()) if m[3] else []
                self.names.append([f"t:{tag}", *(f"c:{n}" for n in names)])
                stack.append(len(tags))
                tags.append(tag)
                self.words.append(0)
                self.linked.append(0)
                self.closed.append(False)
        flush()

    def features(self, i: int) -> list[str]:
        words = self.words[i]
        return [*self.names[i], f"n:{min(7, words.bit_length())}", f"a:{min(3, 4 * self.linked[i] // (words + 1))}", f"e:{self.closed[i]}"]


class PageModel:
    """``weights`` of the features for content, and ``pair[p][c]`` for a parent p with a child c."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)
        self.pair = [[1.0, 0.0], [0.0, 1.0]]

    def infer(self, page: Page, features: list[list[str]]) -> tuple[list[float], list[list[float]]]:
        """The log odds of content for each block, and the messages up and down that led there."""
        (a, b), (c, d) = self.pair
        get, exp, log = self.weights.get, math.exp, math.log
        below = [max(-30.0, min(30.0, sum(get(f, 0.0) for f in own))) for own in features]
        up = [0.0] * len(below)
        for i in range(len(below) - 1, 0, -1):
            x = exp(min(300.0, below[i]))
            up[i] = log((exp(c) + exp(d) * x) / (exp(a) + exp(b) * x))
            below[page.parents[i]] += up[i]
        total, down = below[:], [0.0] * len(below)
        for i in range(1, len(below)):
            x = exp(max(-300.0, min(300.0, total[page.parents[i]] - up[i])))
            down[i] = log((exp(b) + exp(d) * x) / (exp(a) + exp(c) * x))
            total[i] += down[i]
        return total, [below, up]

    def fit(self, pages: list[str], turns: int = 30, rate: float = 0.3) -> PageModel:
        """Learn from pages whose ``data-main`` attribute is "yes" where content begins and "no" where it ends."""
        known = []
        for source in pages:
            page = Page(source)
            labels = []
            for i, names in enumerate(page.names):
                labels.append(1 if "c:yes" in names else 0 if "c:no" in names or i == 0 else labels[page.parents[i]])
            page.names = [[n for n in names if n not in ("c:yes", "c:no")] for names in page.names]
            known.append((page, labels, [page.features(i) for i in range(len(labels))]))
        rng = random.Random(3)
        for turn in range(turns):
            step = rate / (1 + turn / 5)
            for page, labels, features in rng.sample(known, len(known)):
                total, (below, up) = self.infer(page, features)
                for i, y in enumerate(labels):
                    error = y - 1 / (1 + math.exp(-max(-300.0, min(300.0, total[i]))))
                    for f in features[i]:
                        self.weights[f] += step * (error - 0.002 * self.weights[f])
                    if i:
                        p = page.parents[i]
                        joint = [[math.exp(self.pair[u][v] + u * max(-100.0, min(100.0, total[p] - up[i])) + v * max(-100.0, min(100.0, below[i]))) for v in (0, 1)] for u in (0, 1)]
                        whole = sum(map(sum, joint))
                        for u in (0, 1):
                            for v in (0, 1):
                                self.pair[u][v] += 0.1 * step * ((labels[p] == u and y == v) - joint[u][v] / whole)
        self.weights = dict(self.weights)
        return self

    def main_text(self, source: str | None) -> str:
        """The text of all content blocks in page order; empty if there is none."""
        page = Page(source or "")
        odds, _ = self.infer(page, [page.features(i) for i in range(len(page.names))])
        return " ".join(text for block, text in page.pieces if odds[block] > 0)
