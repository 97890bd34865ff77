-- Each flagged kit head beside the revenue that reached its components.
WITH kits AS (
    SELECT h.order_line_id AS head_line_id, h.order_id, h.sku, coalesce(h.suggested_cents, 0) AS kit_cents,
           count(c.order_line_id) AS component_count,
           coalesce(sum(c.pre_tax_cents), 0)::DECIMAL(18, 2) AS allocated_cents
    FROM legacy_kit_lines h
    LEFT JOIN legacy_lines_conformed c ON c.bundle_line_id = h.order_line_id
    WHERE NOT h.is_refund AND h.kit_line = 0 AND h.component_status IN ('M', 'P')
    GROUP BY ALL
)
SELECT *, (kit_cents - allocated_cents)::DECIMAL(18, 2) AS gap_cents,
       CASE WHEN component_count = 0 THEN 'no_components' WHEN gap_cents > 1 THEN 'under'
            WHEN gap_cents < -1 THEN 'over' ELSE 'balanced' END AS finding
FROM kits
