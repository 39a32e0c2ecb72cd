-- Action rows whose log date lies in the example range.
SELECT * FROM visit_actions WHERE date >= :start_date AND date <= :end_date
