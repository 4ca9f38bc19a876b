"""An exact Jaccard similarity join on the word shingles of documents.

Jaccard distance (one minus the similarity) is a metric, so the join runs in metric space. Pivots
partition the documents into regions, and documents near a boundary are replicated into windows
derived from the triangle inequality. Regions are split recursively until they are small enough for
pairwise comparison. `join` provides the operators, `pivots` builds the initial regions, `regions`
splits them on the cluster, and `local` finishes the recursion within a task.
"""
