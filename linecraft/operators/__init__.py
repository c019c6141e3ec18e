"""Reusable DataFrame operators."""

from linecraft.operators.topk import top_k, top_n_per_key

__all__ = ["top_k", "top_n_per_key"]
