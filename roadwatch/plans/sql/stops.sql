SELECT DISTINCT car, "time", card FROM pass_history WHERE car <> '未识别'
