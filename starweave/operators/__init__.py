"""DataFrame transformations.

Unless documented otherwise, a ratings DataFrame has ``user_id``, ``business_id``, finite ``stars``
and a ``rating_id`` of any sortable type that determines the latest rating for each user-business
pair. A requests DataFrame has ``user_id`` and ``business_id``. Ids are non-null and are compared
by exact match.
"""
