-- Per raw row a list of seven flags, one for each consistency rule.
WITH unclean AS (
    SELECT *, id_veiculo AS as_written FROM raw_persons
), parsed AS (
    SELECT *, as_written AS stored_vehicle FROM {{cleaned_rows}}
)
SELECT broken FROM {{rule_flags}}
