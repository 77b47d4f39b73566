-- uses: patient_anchors, acute_events
SELECT * FROM patient_anchors JOIN acute_events USING (recipient_id)
WHERE service_from_dt BETWEEN window_start AND anchor_date
