-- Every row of $source with the base and increment of its time control, in tenths of a second.
SELECT *,
    if(regexp_full_match(time_control, '\d{1,6}(\+\d{1,6})?'), time_control, NULL)
        .string_split('+')::BIGINT[] AS control,
    10 * control[1] AS base,
    10 * coalesce(control[2], 0) AS increment
FROM $source
