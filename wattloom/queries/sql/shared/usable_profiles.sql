-- The stored profiles that have exactly 24 finite means.
usable_profiles AS (
    SELECT *
    FROM stored_profiles
    WHERE len(hourly_mean) = 24 AND len([mean FOR mean IN hourly_mean IF isfinite(mean)]) = 24
)
