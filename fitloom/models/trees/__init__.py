"""Classification trees and random forests, stored as tables with one row per node.

A node has `node_no`, `feature`, `threshold` and `node_class`. The root is node 1. Node k routes a row to
2k if its feature value is at most the threshold, and to 2k + 1 otherwise. Leaves have no feature or threshold.
"""
