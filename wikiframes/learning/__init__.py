"""Models trained on an article table.

Most are count-based models with vocabulary-sized feature spaces, so they are stored as tables and trained and
applied with joins. Scores are summed as integers, so results are deterministic regardless of row order.
"""
