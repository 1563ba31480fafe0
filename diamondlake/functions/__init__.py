"""Column expressions shared by the jobs; all are Spark built-ins, so they stay in codegen."""

from diamondlake.functions.columns import *
