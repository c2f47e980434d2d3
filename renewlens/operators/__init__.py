"""Pure, lazy DataFrame transformations.

Operators never collect data to the driver and never write; the jobs in
``renewlens.plans`` decide what is stored. Each module also carries the
DuckDB SQL that states what its reports return, used by the tests.
"""
