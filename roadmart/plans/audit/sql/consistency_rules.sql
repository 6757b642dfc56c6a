SELECT rule_no::INTEGER AS rule_no, count(broken) AS violations
FROM generate_series(1, 7) rules (rule_no) LEFT JOIN {{broken_rules}} ON broken[rule_no]
GROUP BY rule_no
