"""The gold views as SQL over named silver tables, for catalogs that keep views as text.

They give the rows of the functions of the same names in ``gold``.
"""

from __future__ import annotations

GOLD_VIEWS = {
    "baseline_snapshots": """
SELECT item_id, first.employee_id, store_id, first.date_time, first.quantity
FROM (SELECT store_id, item_id,
             min(struct(date_time IS NOT NULL AS timed, date_time, employee_id IS NOT NULL AS signed, employee_id,
                        quantity IS NOT NULL AS counted, quantity)) AS first
      FROM {silver}.inventory_snapshots GROUP BY store_id, item_id)""",
    "current_inventory": """
WITH moves AS (
  SELECT t.store_id, t.item_id, s.name AS store_name, t.date_time, t.quantity
  FROM {silver}.inventory_transactions t
  JOIN {silver}.stores s ON s.store_id = t.store_id
  JOIN {silver}.inventory_types c ON c.change_type_id = t.change_type_id
  WHERE NOT (s.name <=> 'online' AND c.change_type <=> 'bopis')),
pairs AS (
  SELECT b.store_id, b.item_id, m.store_name, b.quantity, b.date_time, sum(m.quantity) AS moved,
         max(m.date_time) AS last_move
  FROM {gold}.baseline_snapshots b
  JOIN moves m ON m.store_id = b.store_id AND m.item_id = b.item_id AND m.date_time >= b.date_time
  GROUP BY b.store_id, b.item_id, m.store_name, b.quantity, b.date_time),
named AS (
  SELECT p.store_name, i.name AS item_name, min(struct(p.store_id, p.item_id, p.quantity, p.date_time)) AS first,
         coalesce(sum(p.moved), 0L) AS moved, max(p.last_move) AS last_move
  FROM pairs p JOIN {silver}.items i ON i.item_id = p.item_id
  GROUP BY p.store_name, i.name)
SELECT store_name, item_name, first.quantity AS snapshot_quantity, moved AS transactions_quantity,
       first.quantity + moved AS current_inventory, greatest(first.date_time, last_move) AS date_time
FROM named ORDER BY date_time DESC, store_name, item_name""",
    "latest_store_transaction": """
SELECT store_name, newest.trans_id, newest.item_name, newest.date_time, newest.quantity, newest.change_type
FROM (SELECT s.name AS store_name,
             min(struct(-unix_micros(t.date_time) AS age, t.trans_id, t.item_id, t.store_id, i.name AS item_name,
                        t.date_time, t.quantity, c.change_type)) AS newest
      FROM {silver}.inventory_transactions t
      JOIN {silver}.stores s ON s.store_id = t.store_id
      JOIN {silver}.items i ON i.item_id = t.item_id
      JOIN {silver}.inventory_types c ON c.change_type_id = t.change_type_id
      WHERE t.date_time > TIMESTAMP '2021-02-01 00:00:00' AND NOT (s.name <=> 'online' AND c.change_type <=> 'bopis')
      GROUP BY s.name)""",
    "transaction_history": """
SELECT t.date_time, s.name AS store_name, i.name AS item_name, c.change_type, sum(t.quantity) AS quantity
FROM {silver}.inventory_transactions t
JOIN {silver}.stores s ON s.store_id = t.store_id
JOIN {silver}.items i ON i.item_id = t.item_id
JOIN {silver}.inventory_types c ON c.change_type_id = t.change_type_id
WHERE t.date_time > TIMESTAMP '2021-01-24 00:00:00'
GROUP BY t.date_time, s.name, i.name, c.change_type""",
}
