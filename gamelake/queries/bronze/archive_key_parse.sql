SELECT username, url, archive_year, archive_month,
    make_date(archive_year, archive_month, 1) AS month_start, count(*) AS times_listed
FROM addressed__archive_listing
GROUP BY ALL
