"""Operators that turn a text corpus into training data for language models.

Operators take DataFrames and paths; `queries` binds them to a directory of tables. See this
package's README.md for details of each. Nothing else in the library imports this package.
"""

from ratelake.workspace import ship_module_with_tasks

ship_module_with_tasks(__name__)
