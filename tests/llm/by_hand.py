"""Pure-Python reference implementations of tries and Merkle trees, for small inputs only."""

import hashlib
from collections import defaultdict

from tests.llm.corpus import split_words


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def hash_length_prefixed(*values):
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def nulls_first_key(value):
    return (value is not None, value if value is not None else 0)


def build_trie_nodes(conversations):
    """Return the sorted trie nodes for a dict of conversation ids to ``(role, text)`` lists.

    Each node is ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens``,
    followed by the digest of the ids of conversations that end at that node.
    """
    nodes = []

    def visit(conv_ids, depth, parent_id):
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[tuple(conversations[conv_id][depth : depth + 1])].append(conv_id)
        terminal_digest = sha256(",".join(map(str, children.pop((), []))))
        child_stats = [
            visit(child_ids, depth + 1, conv_ids[0]) for child_ids in children.values()
        ]
        n_words = (
            len(split_words(conversations[conv_ids[0]][depth - 1][1])) if depth else 0
        )
        n_leaves = sum(n for n, _ in child_stats) or 1
        saved_tokens = (len(conv_ids) - 1) * n_words + sum(n for _, n in child_stats)
        nodes.append(
            (
                conv_ids[0],
                depth,
                parent_id,
                len(conv_ids),
                len(child_stats),
                n_leaves,
                saved_tokens,
                terminal_digest,
            )
        )
        return n_leaves, saved_tokens

    if conversations:
        visit(sorted(conversations), 0, None)
    return sorted(nodes, key=lambda node: node[:2])


def build_merkle_levels(leaves):
    levels = [list(leaves)]
    while len(level := levels[-1]) > 1:
        levels.append(
            [sha256("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
        )
    return levels


def build_audit_rows(rows, transform_row):
    """Return ``doc_id, leaf, subroot, root, siblings, version_root`` per row of fields to hash.

    ``version_root`` is the root of the tree rebuilt with that row set to ``transform_row(row)``.
    """
    by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (nulls_first_key(row[0]), hash_length_prefixed(*row))
    ):
        by_lang[row[2]].append(row)
    shards = [by_lang[lang] for lang in sorted(by_lang, key=nulls_first_key)]
    trees = [
        build_merkle_levels(hash_length_prefixed(*row) for row in shard)
        for shard in shards
    ]
    top_tree = build_merkle_levels(tree[-1][0] for tree in trees)

    def get_siblings(levels, index):
        return [
            level[index >> height ^ 1]
            for height, level in enumerate(levels)
            if index >> height ^ 1 < len(level)
        ]

    def recompute_root(levels, index, new_leaf):
        if new_leaf == levels[0][index]:
            return levels[-1][0]
        return build_merkle_levels(
            [*levels[0][:index], new_leaf, *levels[0][index + 1 :]]
        )[-1][0]

    return [
        (
            row[0],
            tree[0][leaf_index],
            tree[-1][0],
            top_tree[-1][0],
            get_siblings(tree, leaf_index) + get_siblings(top_tree, shard_index),
            recompute_root(
                top_tree,
                shard_index,
                recompute_root(
                    tree, leaf_index, hash_length_prefixed(*transform_row(row))
                ),
            ),
        )
        for shard_index, (shard, tree) in enumerate(zip(shards, trees))
        for leaf_index, row in enumerate(shard)
    ]
