"""The prefix trie of conversations built in plain Python."""

import hashlib
from collections import defaultdict


def trie_rows(sequences):
    """Rows of the trie of ``sequences`` (conv_id to its (role, text) turns), one per node."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sequences.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return [
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node],
         saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, convs in members.items()]
