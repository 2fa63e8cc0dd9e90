"""Main text of web pages by a linear-chain conditional random field.

The leaf blocks of a page form a chain.  The field gives each block the label
article or frame from its ancestors' tags and class names and from the shape of
its text, and weighs how labels follow one another; Viterbi decoding finds the
best labelling of the whole page.  It is trained on labelled pages: HTML in
which an attribute ``data-label`` says ``main`` or ``frame`` for the blocks
below an element.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.html_blocks import Block, blocks

LABELS = ("frame", "main")
MAX_TRAINING_PAGES = 2000


class ChainModel(NamedTuple):
    """``weights[feature]`` scores (frame, main); ``steps[i][j]`` scores j after i."""

    weights: dict[str, tuple[float, float]]
    steps: tuple[tuple[float, float], tuple[float, float]]


def _log_sum(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis=axis, keepdims=True)
    return np.log(np.exp(a - top).sum(axis=axis)) + top.squeeze(axis)


def train(pages: Sequence[str], rounds: int = 100, ridge: float = 0.002, rate: float = 0.3) -> ChainModel:
    """Fit the field to labelled pages by gradient ascent on the likelihood.

    The model is fitted on one machine, so at most ``MAX_TRAINING_PAGES`` pages
    are accepted.  Blocks without a label count as frame.
    """
    if len(pages) > MAX_TRAINING_PAGES:
        raise ValueError(f"at most {MAX_TRAINING_PAGES} training pages; got {len(pages)}")
    chains = sorted((c for c in map(blocks, pages) if c), key=len)
    names = sorted({f for chain in chains for b in chain for f in b.features})
    index = {f: i for i, f in enumerate(names)}
    longest = max(map(len, chains))
    x = np.zeros((len(chains), longest, len(names)))
    truth = np.zeros((len(chains), longest), dtype=int)
    real = np.zeros((len(chains), longest), dtype=bool)
    for c, chain in enumerate(chains):
        for t, block in enumerate(chain):
            x[c, t, [index[f] for f in block.features]] = 1
            truth[c, t], real[c, t] = block.label == "main", True
    gold = np.eye(2)[truth] * real[..., None]
    pair = real[:, 1:] & real[:, :-1]
    gold_steps = np.einsum("cti,ctj,ct->ij", gold[:, :-1], gold[:, 1:], pair)
    flat = x.reshape(-1, len(names))
    weights, steps = np.zeros((len(names), 2)), np.zeros((2, 2))
    squares, step_squares = np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)
    for _ in range(rounds):
        score = (flat @ weights).reshape(*real.shape, 2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            moved = score[:, t] + _log_sum(ahead[:, t - 1, :, None] + steps, 1)
            ahead[:, t] = np.where(real[:, t, None], moved, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            moved = _log_sum(steps + (score + behind)[:, t + 1, None, :], 2)
            behind[:, t] = np.where(real[:, t + 1, None], moved, 0)
        total = _log_sum(ahead[:, -1], 1)
        expected = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
        both = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :]
                      - total[:, None, None, None]) * pair[..., None, None]
        slope = flat.T @ (gold - expected).reshape(-1, 2) / len(chains) - ridge * weights
        step_slope = (gold_steps - both.sum((0, 1))) / len(chains) - ridge * steps
        squares += slope ** 2
        step_squares += step_slope ** 2
        weights += rate * slope / np.sqrt(squares)
        steps += rate * step_slope / np.sqrt(step_squares)
    return ChainModel({f: tuple(map(float, weights[i])) for f, i in index.items()},
                      tuple(tuple(map(float, row)) for row in steps))


def decode(chain: Sequence[Block], model: ChainModel) -> list[bool]:
    """Viterbi: for each block, whether the best labelling calls it article."""
    (ff, fm), (mf, mm) = model.steps
    frame = main = 0.0
    back = []
    for t, block in enumerate(chain):
        own = [model.weights[f] for f in block.features if f in model.weights]
        as_frame, as_main = sum(w[0] for w in own), sum(w[1] for w in own)
        if t:
            to_frame, to_main = main + mf > frame + ff, main + mm >= frame + fm
            back.append((to_frame, to_main))
            as_frame += main + mf if to_frame else frame + ff
            as_main += main + mm if to_main else frame + fm
        frame, main = as_frame, as_main
    label = main >= frame
    labels = [label]
    for step in reversed(back):
        label = step[label]
        labels.append(label)
    return labels[:0:-1] + labels[:1] if chain else []


def main_text(page: str | None, model: ChainModel) -> str:
    chain = blocks(page)
    return "\n".join(b.text for b, keep in zip(chain, decode(chain, model)) if keep)


def extract_main_text(pages: DataFrame, model: ChainModel, html: str = "html") -> DataFrame:
    """``pages`` with its ``html`` column replaced by ``text`` and ``n_chars``.

    ``text`` joins the article's blocks by line breaks.  It is empty for null or
    empty pages and where no block is article.  Other columns pass unchanged,
    except that ones named ``text`` or ``n_chars`` are replaced.
    """
    @F.pandas_udf("string")
    def of(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, model) for page in column], dtype=object)

    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html, "text", "n_chars")]
    return (pages.select(*others, of(F.col(html)).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
