"""Graph algorithms on an edge DataFrame with the long columns `src` and `dst`.

Adjacency lists are never collected: messages are combined before the shuffle, and each iteration
joins materialized tables, whose skewed partitions Spark can split. Checkpointing every iteration
to shared storage also truncates lineage and lets a job survive executor loss.
"""
