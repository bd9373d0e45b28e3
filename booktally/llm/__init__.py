"""Text corpus preprocessing for language model training.

``documents`` are rows with an integer ``doc_id`` and a ``text``. Throughout this package, null text
is treated as empty, texts are never truncated, empty input produces empty output, and an output
column overwrites any input column of the same name. Nothing else in the library imports this
package.
"""

from booktally.scaling.execution import register_module_by_value

register_module_by_value(__name__)
