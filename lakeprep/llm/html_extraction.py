"""Main text of web pages by minimum cut.

A page is cut into blocks of text.  A naive Bayes classifier on length, links, punctuation
and element, together with hints of tags and names, gives each block a cost for being
called content or boilerplate; neighbours in the page and in the document tree pay for
being called differently.  The cheapest labelling is a minimum cut.  The classifier learns
from the blocks of all pages that lie in elements with a clear meaning.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.text import packed, unpacked
from lakeprep.session import load, prepare

# A comment, a tag with its attributes, text, or a lone bracket.
PARTS = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|([^<]+|<)""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their contents are never text of the page.
UNSEEN = frozenset("head title script style noscript template svg math iframe object canvas textarea select button audio video".split())
# A new one ends an open one of the same kind.
UNCLOSED = frozenset("p li dt dd tr td th option".split())

CONTENT_TAGS, OTHER_TAGS = frozenset(["article", "main"]), frozenset("nav footer aside menu dialog".split())
CONTENT_NAMES = frozenset("article content post entry story main".split())
OTHER_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form "
    "header login masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo promoted recommended "
    "related reply replies search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split()
)
# Of these, the ones that may hold articles which are not the page's own.
LIST_NAMES = frozenset("comment comments disqus promo promoted recommended related reply replies sponsor sponsored teaser widget".split())
# Names such as "with-sidebar" or "no-ads" describe what surrounds them.
MODIFIED = re.compile(r"\b(?:has|hide|is|no|not|show|with|without)[-_][\w-]+")

# Costs of hints.  Named elements and forms may surround a whole article, which then counts
# for itself; text with content names counts only within forms.
HINT, OTHER_HINT, NAMED_HINT, FORM_HINT = 5.0, -8.0, -6.0, -5.0
# The classifier's log-odds count up to this much.
MOST = 2.0
# Between blocks next to each other, and between neighbours under one parent.
NEXT, SIBLING = 0.5, 0.75

# What the classifier knows before it sees pages: examples of content and of boilerplate for
# each value of a feature.
EXAMPLES = {
    "length": [(2, 8), (3, 7), (5, 5), (7, 3), (9, 1), (9, 1), (9, 1)],
    "links": [(7, 4), (5, 3), (1, 9)],
    "sentence": [(3, 7), (7, 3)],
    "element": [(7, 2), (4, 4), (3, 5), (3, 6)],
}


@dataclass
class Block:
    """Text between two block-level tags."""

    text: str
    hint: float
    parent: int
    linked: int
    tag: str

    def features(self) -> dict[str, int]:
        """The block as the classifier sees it: a small number for each feature."""
        kind = 0 if self.tag == "p" else 1 if self.tag[:1] == "h" else 2 if self.tag in ("li", "td", "th", "dd", "dt") else 3
        return {
            "length": min((len(self.text) // 16 + 1).bit_length() - 1, 6), "links": min(math.ceil(2 * self.linked / len(self.text)), 2),
            "sentence": int(self.text[-1] in ".!?…。"), "element": kind,
        }


def _hint(tag: str, attributes: str, outside: float, in_article: bool) -> float:
    """Cost for boilerplate (above 0) or content (below 0) that an element gives its text."""
    found = NAMES.findall(attributes) if attributes and tag not in ("html", "body") else []
    names = {word for values in found for word in re.split(r"[^a-z]+", MODIFIED.sub(" ", "".join(values).lower()))}
    if tag in OTHER_TAGS or (tag == "header" and not in_article):
        return OTHER_HINT
    if tag in CONTENT_TAGS and (names & CONTENT_NAMES or not names & OTHER_NAMES):
        return HINT if outside >= NAMED_HINT and not (in_article and outside < 0) else outside
    if names & OTHER_NAMES:
        return OTHER_HINT if names & LIST_NAMES or in_article else min(outside, NAMED_HINT)
    if tag == "form":
        return min(outside, FORM_HINT)
    if names & CONTENT_NAMES and outside >= FORM_HINT and not in_article:
        return HINT
    return outside


def blocks(page: str) -> list[Block]:
    """Visible blocks of text in page order, with references decoded."""
    found: list[Block] = []
    # Open elements: tag, hint, number, within an article.
    stack: list[tuple[str, float, int, bool]] = [("", 0.0, 0, False)]
    text: list[str] = []
    linked = number = at = links = 0

    def close() -> None:
        nonlocal linked
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                found.append(Block(joined, stack[-1][1], stack[-2][2] if len(stack) > 1 else 0, linked, stack[-1][0]))
            text.clear()
        linked = 0

    while part := PARTS.match(page, at):
        at = part.end()
        shut, tag, attributes, plain = part.groups()
        if plain is not None:
            text.append(plain)
            linked += len(plain) if links else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if shut else 1
            elif tag == "br":
                text.append(" ")
            continue
        if tag in UNSEEN and attributes.endswith("/"):
            continue
        if tag in UNSEEN and not shut:
            # Skip to the end tag; a head without one ends at the body.
            end = re.compile(r"</head\s*>|(?=<body\b)" if tag == "head" else rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        close()
        links = 0
        if shut:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in EMPTY:
            if tag in UNCLOSED and stack[-1][0] == tag:
                stack.pop()
            _, outside, _, inside = stack[-1]
            number += 1
            stack.append((tag, _hint(tag, attributes, outside, inside), number, inside or tag in CONTENT_TAGS))
    close()
    return found


def minimum_cut(costs: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Cheapest labels: node ``i`` pays ``costs[i]`` if false; below 0, its size if true.

    Nodes at the two ends of an edge pay its weight if their labels differ.
    Returns true for the nodes on the source's side of the cut.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    costs, label = list(costs), [None] * len(costs)
    # A node whose own cost outweighs all its edges takes its own side in any minimum
    # cut; its edges become costs of its neighbours.
    waiting = deque(range(len(costs)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(costs[i]) >= sum(near[i].values()):
            label[i] = costs[i] > 0
            for j, weight in near[i].items():
                costs[j] += weight if label[i] else -weight
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    rest = [i for i, side in enumerate(label) if side is None]
    if rest:
        source, sink = len(costs), len(costs) + 1
        room = {i: dict(near[i]) for i in rest} | {source: {}, sink: {}}
        for i in rest:
            room[source][i], room[i][source] = max(costs[i], 0.0), 0.0
            room[i][sink], room[sink][i] = max(-costs[i], 0.0), 0.0
        reached = _saturate(room, source, sink)
        for i in rest:
            label[i] = i in reached
    return label


def _saturate(room: dict[int, dict[int, float]], source: int, sink: int) -> set[int]:
    """Push flow along shortest paths until none is left; returns what the source reaches."""
    while True:
        before, queue = {source: source}, deque([source])
        while queue and sink not in before:
            node = queue.popleft()
            for other, left in room[node].items():
                if left > 1e-9 and other not in before:
                    before[other] = node
                    queue.append(other)
        if sink not in before:
            return set(before)
        path, node = [], sink
        while node != source:
            path.append((before[node], node))
            node = before[node]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


Odds = dict[str, list[float]]


def log_odds(counts: dict[tuple[str, int, bool], int]) -> Odds:
    """For each value of each feature, how much it speaks for content.

    ``counts`` has the number of blocks by feature, value and whether they are content.
    """
    odds = {}
    for feature, examples in EXAMPLES.items():
        seen = [[start[1 - content] + counts.get((feature, value, bool(content)), 0) for value, start in enumerate(examples)] for content in (0, 1)]
        odds[feature] = [math.log(good / sum(seen[1]) * sum(seen[0]) / bad) for bad, good in zip(*seen, strict=True)]
    return odds


def main_text(page: str | None, odds: Odds | None = None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    odds, found = odds or log_odds({}), blocks(page or "")
    costs = [b.hint + min(max(sum(odds[feature][value] for feature, value in b.features().items()), -MOST), MOST) for b in found]
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if i:
            edges[i - 1, i] = NEXT
        if (j := last.get(block.parent)) is not None:
            edges[j, i] = edges.get((j, i), 0.0) + SIBLING
        last[block.parent] = i
    return "\n".join(b.text for b, content in zip(found, minimum_cut(costs, edges), strict=True) if content)


def _clear_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Numbers of blocks with a clear hint, by feature, value and hint."""
    for batch in batches:
        counts = Counter(
            (feature, value, block.hint > 0) for page in batch["html"] for block in blocks(page or "") if block.hint in (HINT, OTHER_HINT) for feature, value in block.features().items()
        )
        yield pd.DataFrame([(*key, count) for key, count in counts.items()], columns=["feature", "value", "content", "blocks"])


def learn_odds(pages: DataFrame, source: str = "html") -> Odds:
    """Log-odds of every feature, counted over the clear blocks of all pages."""
    counted = pages.select(F.col(source).alias("html")).mapInPandas(_clear_blocks, "feature string, value int, content boolean, blocks long")
    totals = counted.groupBy("feature", "value", "content").agg(F.sum("blocks")).collect()
    return log_odds({(feature, value, content): count for feature, value, content, count in totals})


def extract_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """Add the main ``text`` of every page and its length ``n_chars``; null pages have none."""
    odds = learn_odds(pages, source)

    def extracted(found: pd.Series) -> pd.Series:
        return found.map(lambda page: main_text(page, odds))

    found = packed(pages).withColumn("text", F.pandas_udf(extracted, "string")(F.col("row")[source]))
    return unpacked(found.withColumn("n_chars", F.length("text").cast("long")), "text", "n_chars")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    prepare(spark)
    return extract_text(load(spark, base_dir, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")
