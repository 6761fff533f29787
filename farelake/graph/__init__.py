"""Graph algorithms on the network of trips between locations.

A single aggregation reduces the trips to an edge table. All iterations run as joins on that table;
only a few aggregates are collected to the driver in each iteration.
"""
