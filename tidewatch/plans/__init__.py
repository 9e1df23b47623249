"""E-commerce analyses, with one package per subject area.

In each package, ``queries`` runs every analysis against a directory of tables, and the other modules
implement the analyses and jobs as functions of DataFrames. Each ``.sql`` file is the reference SQL
that defines the expected result of the query with the same name.
"""
