"""Text corpus preprocessing for LLM training. The rest of dockpulse does not depend on it.

Operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name.
Unless documented otherwise, null text is treated as empty and a null id is valid and sorts first.
Rows with the same id and text are treated as one document and all receive the same result.
"""

from dockpulse.session import pickle_module_by_value

pickle_module_by_value(__name__)
