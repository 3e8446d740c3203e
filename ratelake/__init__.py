"""ETL pipelines for published deposit yields, treasury-bill yields and currency quotes.

Data moves through four layers: raw documents, bronze CSV rows, silver staged rates and the gold
fact table. See the README for the package layout and the list of jobs.
"""

__version__ = "0.1.0"
