"""Graph algorithms over edge tables.

Each iteration joins the partitioned edges with the node state and aggregates incoming messages per
node. Every few iterations the state is checkpointed to truncate its lineage, and the previous
checkpoint is deleted.
"""
