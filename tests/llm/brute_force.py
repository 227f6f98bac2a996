"""Brute-force reference implementations of similarity search and tool-call linking."""

import json
import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import regex

from tests.brute_force import components_of


def windows(words: list, width: int = 5) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def cluster_near_duplicates(texts: dict[int, str]) -> dict[int, int]:
    """Map each document ID to the lowest ID in its cluster by comparing all pairs that share a shingle."""
    tokens_by_doc = {
        doc_id: text.lower().encode().split() for doc_id, text in texts.items()
    }
    shingle_counts = {
        doc_id: Counter(windows(tokens) or [tuple(tokens)])
        for doc_id, tokens in tokens_by_doc.items()
    }
    inverted_index = defaultdict(list)
    overlaps = Counter()
    for doc_id, shingles in shingle_counts.items():
        for shingle, count in shingles.items():
            inverted_index[shingle].append((doc_id, count))
    for postings in inverted_index.values():
        for (left_id, left_count), (right_id, right_count) in combinations(postings, 2):
            overlaps[left_id, right_id] += min(left_count, right_count)
    sizes = {doc_id: shingles.total() for doc_id, shingles in shingle_counts.items()}
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 5 * overlap >= 4 * (sizes[a] + sizes[b] - overlap)
    ]
    return {doc_id: doc_id for doc_id in texts} | {
        doc_id: min(ids) for ids in components_of(edges) for doc_id in ids
    }


def find_contamination(
    texts: dict[int, str], items: dict[int, str], threshold: str = "0.8"
) -> list[tuple[int, int, float]]:
    """Return (doc_id, item_id, containment) for each document and benchmark item at or above the threshold."""

    def tokenize(text: str) -> list[str]:
        segmented = regex.sub(
            r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \g<0> ", text.upper()
        )
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", segmented)

    shingles_by_item = {
        item_id: set(windows(tokens, min(len(tokens), 5)))
        for item_id, text in items.items()
        if (tokens := tokenize(text))
    }
    widths = {
        len(shingle)
        for item_shingles in shingles_by_item.values()
        for shingle in item_shingles
    }
    shingles_by_doc = {
        doc_id: {
            shingle for width in widths for shingle in windows(tokenize(text), width)
        }
        for doc_id, text in texts.items()
    }
    min_containment = Fraction(threshold)
    return [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in shingles_by_doc.items()
        for item_id, item_shingles in shingles_by_item.items()
        if doc_shingles & item_shingles
        and len(doc_shingles & item_shingles) >= min_containment * len(item_shingles)
    ]


def link_messages(rows: list[tuple]) -> list[tuple]:
    """Link tool calls to results. Assumes sorted messages, distinct turns and only valid calls to known tools."""
    conversations = (
        _link_conversation(list(group))
        for _, group in groupby(rows, lambda row: row[0])
    )
    return [message for conversation in conversations for message in conversation]


def _link_conversation(rows: list[tuple]) -> list[tuple]:
    calls = {
        (turn, index): call
        for _, turn, _, _, tool_calls, _ in rows
        for index, call in enumerate(tool_calls or [])
    }
    site_by_id = {
        call["id"]: site for site, call in reversed(calls.items()) if call["id"]
    }
    result_turns = {
        call_id: turn
        for _, turn, role, _, _, call_id in reversed(rows)
        if role == "tool"
    }
    deps = {
        site: sorted(set(call["depends_on"]) - {None}) for site, call in calls.items()
    }
    levels = dict.fromkeys(calls, math.inf)
    for _ in calls:
        for site in calls:
            levels[site] = max(
                (
                    levels[site_by_id[dep]] + 1
                    for dep in deps[site]
                    if dep in site_by_id
                ),
                default=0,
            )

    messages = []
    for conv_id, turn, role, text, _, call_id in rows:
        sites = sorted((site for site in calls if site[0] == turn), key=levels.get)
        sites_with_id = [site for site in sites if calls[site]["id"]]
        deduped_sites = [
            site for site in sites_with_id if site_by_id[calls[site]["id"]] == site
        ]
        dep_sites = [site_by_id.get(dep) for site in sites for dep in deps[site]]
        issue_flags = {
            "circular_dependency": any(levels[site] == math.inf for site in sites),
            "duplicate_call_id": deduped_sites != sites_with_id,
            "duplicate_result": call_id in site_by_id and result_turns[call_id] != turn,
            "later_dependency": any(site and site[0] > turn for site in dep_sites),
            "missing_call_id": sites_with_id != sites,
            "missing_result": any(
                calls[site]["id"] not in result_turns for site in deduped_sites
            ),
            "orphan_result": role == "tool" and call_id not in site_by_id,
            "unknown_dependency": None in dep_sites,
        }
        issues = [name for name, applies in issue_flags.items() if applies]
        normalized_calls = [
            _drop_nulls(
                {
                    **calls[site],
                    "arguments": json.loads(calls[site]["arguments"]),
                    "depends_on": deps[site] or None,
                }
            )
            for site in sites
        ]
        payload = _drop_nulls(
            {
                "content": text,
                "role": role,
                "tool_call_id": call_id,
                "tool_calls": normalized_calls or None,
            }
        )
        call_site = site_by_id[call_id] if role == "tool" and not issues else None
        sort_key = (
            (call_site[0], levels[call_site], call_site[1])
            if call_site
            else (turn, -1, 0)
        )
        message_json = json.dumps(payload, sort_keys=True, separators=(",", ":"))
        messages.append(
            (sort_key, conv_id, turn, role, len(sites), message_json, issues)
        )
    return [
        (conv_id, position, *rest)
        for position, (_, conv_id, *rest) in enumerate(sorted(messages))
    ]


def _drop_nulls(record: dict) -> dict:
    return {key: value for key, value in record.items() if value is not None}
