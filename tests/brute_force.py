"""Brute-force reference implementations of the library's algorithms, in plain Python and NumPy."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np


def word_set(title: str | None) -> set[str]:
    return set(re.findall("[a-z0-9]+", (title or "").lower()))


def f1(labels: np.ndarray, predicted: np.ndarray) -> float:
    denominator = labels.sum() + predicted.sum()
    return 2 * (labels * predicted).sum() / denominator if denominator else 0.0


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    selected = scores >= scores[labels == 1][:, None]
    return (selected @ labels / selected.sum(axis=1)).mean()


def best_threshold(labels: np.ndarray, scores: np.ndarray) -> float:
    candidates = sorted({round(score * 10_000) / 10_000 for score in scores})
    if len(candidates) > 500:
        sorted_scores, candidates = sorted(scores), []
        for step in range(500):
            i, rem = divmod(step * (len(sorted_scores) - 1), 499)
            candidates.append(
                sorted_scores[i]
                + (sorted_scores[i + bool(rem)] - sorted_scores[i]) * (rem / 499)
            )
    return max(
        candidates, key=lambda threshold: f1(labels, scores >= threshold), default=0.5
    )


def fit_standardizer(train: np.ndarray):
    scale = np.where(np.ptp(train, axis=0) > 0, train.std(axis=0), 1.0)
    return lambda features: (features - train.mean(axis=0)) / scale


def fit_reference_logistic(train: np.ndarray, labels: np.ndarray):
    """Fit logistic regression by Newton's method. Return the coefficients (intercept last) and a scoring function."""
    standardize = fit_standardizer(train)

    def build_design_matrix(features: np.ndarray) -> np.ndarray:
        return np.column_stack([standardize(features), np.ones(len(features))])

    x = build_design_matrix(train)
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * train.shape[1] + [0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = penalty + (x.T * (weights * p * (1 - p))) @ x
        beta -= np.linalg.solve(
            hessian, penalty @ beta + x.T @ (weights * (p - labels))
        )
    return (
        beta,
        lambda features: (1 + np.tanh(build_design_matrix(features) @ beta / 2)) / 2,
    )


def reference_clusters(links: list[tuple[int, int]]) -> list[dict]:
    neighbours = defaultdict(set)
    for a, b in links:
        neighbours["a", a].add(("b", b))
        neighbours["b", b].add(("a", a))
    rows, unvisited = [], set(neighbours)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            members.extend(neighbours[member] & unvisited)
            unvisited -= neighbours[member]
        a_ids = [record_id for side, record_id in members if side == "a"]
        cluster_fields = {
            "cluster_id": min(a_ids),
            "records_a": len(a_ids),
            "records_b": len(members) - len(a_ids),
        }
        rows += [
            {"side": side, "id": record_id, **cluster_fields}
            for side, record_id in members
        ]
    return rows


def greedy_links(
    candidates: list[tuple[int, int, float]], min_score: float
) -> set[tuple[int, int, float]]:
    links, matched = set(), set()
    for a, b, score in sorted(candidates, key=lambda row: (-row[2], row[0], row[1])):
        if score >= min_score and not {("a", a), ("b", b)} & matched:
            links.add((a, b, score))
            matched |= {("a", a), ("b", b)}
    return links


_CSV_FIELD = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'
_CSV_RECORD = rf"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"


def is_csv_record(text: str) -> bool:
    return re.fullmatch(_CSV_RECORD, text) is not None


def parse_csv_records(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Parse numbered lines into CSV records in order, falling back to one line where no valid record starts."""
    text = "".join(f"{content}\n" for _, content in lines)
    records = []
    line_index = 0
    for record in re.finditer(rf"({_CSV_RECORD}|[^\n]*?)\r?\n", text):
        records.append((lines[line_index][0], record[1]))
        line_index += record[0].count("\n")
    return records
