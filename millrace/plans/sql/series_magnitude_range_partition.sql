-- Series rows with their Magnitude range bucket (0..20 in steps of 1, else -1).
SELECT *, CAST(CASE WHEN Magnitude >= 0 AND Magnitude < 21 THEN floor((Magnitude - 0) / 1) ELSE -1 END AS INTEGER) AS bucket
FROM series_obs
