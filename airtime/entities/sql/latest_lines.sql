-- The last usable line of each channel-day, and how many it has.
SELECT *, count(*) OVER (PARTITION BY channel_id, date) AS lines
FROM usable_lines
QUALIFY row_number() OVER (
    PARTITION BY channel_id, date ORDER BY landed_at DESC, delivery_id DESC, line_no DESC) = 1
